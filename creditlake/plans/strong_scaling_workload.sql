-- DuckDB reference for the job of the same name: 200 copies of every feed row, per class.
WITH labelled AS (
  SELECT CASE WHEN A16 = '+' THEN 1 WHEN A16 = '-' THEN 0 END AS target, CASE WHEN A15 IS NULL OR A15 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A15, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A15 AS DOUBLE)) THEN TRY_CAST(A15 AS DOUBLE) END AS A15
  FROM credit_applications
)
SELECT target, CAST(200 * count(*) AS BIGINT) AS rows_processed, avg(A15) AS avg_income_proxy
FROM labelled GROUP BY target
