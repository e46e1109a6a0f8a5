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
folded AS (SELECT *, CAST(row_number() OVER (PARTITION BY target ORDER BY CAST(('0x' || substr(md5('fold:' || CAST(application_id AS VARCHAR)), 1, 8)) AS BIGINT), application_id) % 3 AS INT) AS cv_fold FROM training),
fits AS (SELECT * FROM (VALUES (-1), (0), (1), (2)) v(fold)),
fitting AS (SELECT f.fold, t.* FROM fits f JOIN folded t ON f.fold = -1 OR t.cv_fold <> f.fold),
numeric_stats AS (
  SELECT CAST(fold AS INT) AS fold, column_name, CAST(NULL AS VARCHAR) AS level, avg(value) AS value
  FROM (SELECT fold, 'A2' AS column_name, A2 AS value FROM fitting UNION ALL SELECT fold, 'A3' AS column_name, A3 AS value FROM fitting UNION ALL SELECT fold, 'A8' AS column_name, A8 AS value FROM fitting UNION ALL SELECT fold, 'A11' AS column_name, A11 AS value FROM fitting UNION ALL SELECT fold, 'A14' AS column_name, A14 AS value FROM fitting UNION ALL SELECT fold, 'A15' AS column_name, A15 AS value FROM fitting UNION ALL SELECT fold, 'debt_income_ratio_proxy' AS column_name, debt_income_ratio_proxy AS value FROM fitting UNION ALL SELECT fold, 'income_stability_proxy' AS column_name, income_stability_proxy AS value FROM fitting UNION ALL SELECT fold, 'has_credit_history_flag' AS column_name, has_credit_history_flag AS value FROM fitting UNION ALL SELECT fold, 'high_credit_limit_flag' AS column_name, high_credit_limit_flag AS value FROM fitting) cells GROUP BY fold, column_name
),
level_counts AS (
  SELECT fold, column_name, level, count(*) AS n FROM (SELECT fold, 'A1' AS column_name, A1 AS level FROM fitting UNION ALL SELECT fold, 'A4' AS column_name, A4 AS level FROM fitting UNION ALL SELECT fold, 'A5' AS column_name, A5 AS level FROM fitting UNION ALL SELECT fold, 'A6' AS column_name, A6 AS level FROM fitting UNION ALL SELECT fold, 'A7' AS column_name, A7 AS level FROM fitting UNION ALL SELECT fold, 'A9' AS column_name, A9 AS level FROM fitting UNION ALL SELECT fold, 'A10' AS column_name, A10 AS level FROM fitting UNION ALL SELECT fold, 'A12' AS column_name, A12 AS level FROM fitting UNION ALL SELECT fold, 'A13' AS column_name, A13 AS level FROM fitting) cells
  WHERE level IS NOT NULL GROUP BY fold, column_name, level
),
level_stats AS (
  SELECT CAST(fold AS INT) AS fold, column_name, level,
    CAST(row_number() OVER (PARTITION BY fold, column_name ORDER BY n DESC, level) - 1 AS DOUBLE) AS value
  FROM level_counts
)
SELECT * FROM numeric_stats UNION ALL SELECT * FROM level_stats
