-- DuckDB reference for the job of the same name: copies grow with the resource level.
WITH labelled AS (SELECT CASE WHEN A16 = '+' THEN 1 WHEN A16 = '-' THEN 0 END AS target FROM credit_applications),
settings AS (SELECT * FROM (VALUES (2, 120), (4, 240), (8, 480), (16, 960)) s(resource_level, copies)),
per_class AS (SELECT target, count(*) AS n FROM labelled GROUP BY target)
SELECT CAST(s.resource_level AS BIGINT) AS resource_level, p.target, CAST(s.copies * p.n AS BIGINT) AS records,
  CAST(s.copies * (SELECT count(*) FROM labelled) AS BIGINT) AS rows_processed
FROM settings s, per_class p
