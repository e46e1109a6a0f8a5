-- DuckDB reference for the job of the same name, over the raw feed registered as credit_applications.
WITH labelled AS (SELECT CASE WHEN A16 = '+' THEN 1 WHEN A16 = '-' THEN 0 END AS target FROM credit_applications)
SELECT target, false AS is_total, CAST(count(*) AS BIGINT) AS records FROM labelled GROUP BY target
UNION ALL
SELECT CAST(NULL AS INT) AS target, true AS is_total, CAST(count(*) AS BIGINT) AS records FROM labelled
