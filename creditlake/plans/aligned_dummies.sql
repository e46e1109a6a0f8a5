-- DuckDB reference for the job of the same name, over the raw feed registered as credit_applications.
WITH current_rows AS (
  SELECT * FROM credit_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY loaded_at DESC) = 1
),
parsed AS (
  SELECT application_id, loaded_at, CASE WHEN A1 IN ('', '?', 'NaN') THEN NULL ELSE A1 END AS A1, CASE WHEN A2 IS NULL OR A2 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A2 AS DOUBLE)) THEN TRY_CAST(A2 AS DOUBLE) END AS A2, CASE WHEN A3 IS NULL OR A3 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A3 AS DOUBLE)) THEN TRY_CAST(A3 AS DOUBLE) END AS A3, CASE WHEN A4 IN ('', '?', 'NaN') THEN NULL ELSE A4 END AS A4, CASE WHEN A5 IN ('', '?', 'NaN') THEN NULL ELSE A5 END AS A5, CASE WHEN A6 IN ('', '?', 'NaN') THEN NULL ELSE A6 END AS A6, CASE WHEN A7 IN ('', '?', 'NaN') THEN NULL ELSE A7 END AS A7, CASE WHEN A8 IS NULL OR A8 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A8, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A8 AS DOUBLE)) THEN TRY_CAST(A8 AS DOUBLE) END AS A8, CASE WHEN A9 IN ('', '?', 'NaN') THEN NULL ELSE A9 END AS A9, CASE WHEN A10 IN ('', '?', 'NaN') THEN NULL ELSE A10 END AS A10, CASE WHEN A11 IS NULL OR A11 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A11, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A11 AS DOUBLE)) THEN TRY_CAST(A11 AS DOUBLE) END AS A11, CASE WHEN A12 IN ('', '?', 'NaN') THEN NULL ELSE A12 END AS A12, CASE WHEN A13 IN ('', '?', 'NaN') THEN NULL ELSE A13 END AS A13, CASE WHEN A14 IS NULL OR A14 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A14, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A14 AS DOUBLE)) THEN TRY_CAST(A14 AS DOUBLE) END AS A14, CASE WHEN A15 IS NULL OR A15 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A15, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A15 AS DOUBLE)) THEN TRY_CAST(A15 AS DOUBLE) END AS A15, CASE WHEN A16 IN ('', '?', 'NaN') THEN NULL ELSE A16 END AS A16,
    CASE WHEN A16 = '+' THEN 1 WHEN A16 = '-' THEN 0 END AS target,
    CASE WHEN CAST(('0x' || substr(md5('split:' || CAST(application_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000 THEN 'train'
         WHEN CAST(('0x' || substr(md5('split:' || CAST(application_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 8500 THEN 'validation' ELSE 'test' END AS split
  FROM current_rows
),
model_rows AS (
  SELECT *,
    CASE WHEN A2 + 1 = 0 THEN NULL ELSE A3 / (A2 + 1) END AS debt_income_ratio_proxy,
    CASE WHEN 1 + coalesce(A15, 0) > 0 THEN ln(1 + coalesce(A15, 0)) END AS income_stability_proxy,
    CAST(coalesce(A9 = 't', false) AS DOUBLE) AS has_credit_history_flag,
    CAST(coalesce(A14, 0) >= 200 AS DOUBLE) AS high_credit_limit_flag
  FROM parsed
),
training AS (SELECT * FROM model_rows WHERE split = 'train' AND target IS NOT NULL),
level_counts AS (
  SELECT column_name, value, count(*) AS n FROM (SELECT 'A1' AS column_name, A1 AS value FROM training UNION ALL SELECT 'A4' AS column_name, A4 AS value FROM training UNION ALL SELECT 'A5' AS column_name, A5 AS value FROM training UNION ALL SELECT 'A6' AS column_name, A6 AS value FROM training UNION ALL SELECT 'A7' AS column_name, A7 AS value FROM training UNION ALL SELECT 'A9' AS column_name, A9 AS value FROM training UNION ALL SELECT 'A10' AS column_name, A10 AS value FROM training UNION ALL SELECT 'A12' AS column_name, A12 AS value FROM training UNION ALL SELECT 'A13' AS column_name, A13 AS value FROM training) cells
  WHERE value IS NOT NULL GROUP BY column_name, value
),
modes AS (
  SELECT column_name, value AS mode FROM level_counts
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1
),
filled AS (SELECT application_id, split, target, 'A1' AS column_name, coalesce(A1, coalesce((SELECT mode FROM modes WHERE column_name = 'A1'), 'missing')) AS value FROM model_rows UNION ALL SELECT application_id, split, target, 'A4' AS column_name, coalesce(A4, coalesce((SELECT mode FROM modes WHERE column_name = 'A4'), 'missing')) AS value FROM model_rows UNION ALL SELECT application_id, split, target, 'A5' AS column_name, coalesce(A5, coalesce((SELECT mode FROM modes WHERE column_name = 'A5'), 'missing')) AS value FROM model_rows UNION ALL SELECT application_id, split, target, 'A6' AS column_name, coalesce(A6, coalesce((SELECT mode FROM modes WHERE column_name = 'A6'), 'missing')) AS value FROM model_rows UNION ALL SELECT application_id, split, target, 'A7' AS column_name, coalesce(A7, coalesce((SELECT mode FROM modes WHERE column_name = 'A7'), 'missing')) AS value FROM model_rows UNION ALL SELECT application_id, split, target, 'A9' AS column_name, coalesce(A9, coalesce((SELECT mode FROM modes WHERE column_name = 'A9'), 'missing')) AS value FROM model_rows UNION ALL SELECT application_id, split, target, 'A10' AS column_name, coalesce(A10, coalesce((SELECT mode FROM modes WHERE column_name = 'A10'), 'missing')) AS value FROM model_rows UNION ALL SELECT application_id, split, target, 'A12' AS column_name, coalesce(A12, coalesce((SELECT mode FROM modes WHERE column_name = 'A12'), 'missing')) AS value FROM model_rows UNION ALL SELECT application_id, split, target, 'A13' AS column_name, coalesce(A13, coalesce((SELECT mode FROM modes WHERE column_name = 'A13'), 'missing')) AS value FROM model_rows),
train_levels AS (SELECT DISTINCT column_name, value FROM filled WHERE split = 'train' AND target IS NOT NULL)
SELECT f.application_id, f.column_name, t.value AS hot_level
FROM filled f LEFT JOIN train_levels t ON t.column_name = f.column_name AND t.value = f.value
