-- DuckDB reference for the per-branch quality profile of the raw feed.
SELECT branch_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) AS invalid_rows,
  avg(CAST(A1 IS NULL AS INT) + CAST(A2 IS NULL AS INT) + CAST(A3 IS NULL AS INT) + CAST(A4 IS NULL AS INT) + CAST(A5 IS NULL AS INT) + CAST(A6 IS NULL AS INT) + CAST(A7 IS NULL AS INT) + CAST(A8 IS NULL AS INT) + CAST(A9 IS NULL AS INT) + CAST(A10 IS NULL AS INT) + CAST(A11 IS NULL AS INT) + CAST(A12 IS NULL AS INT) + CAST(A13 IS NULL AS INT) + CAST(A14 IS NULL AS INT) + CAST(A15 IS NULL AS INT)) AS avg_missing_fields,
  CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE target IS NOT NULL), 0) AS approval_rate,
  max(loaded_at) AS last_loaded_at
FROM (SELECT application_id, branch_id, submitted_at, loaded_at, CASE WHEN A1 IN ('', '?', 'NaN') THEN NULL ELSE A1 END AS A1, CASE WHEN A2 IS NULL OR A2 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A2 AS DOUBLE)) THEN TRY_CAST(A2 AS DOUBLE) END AS A2, CASE WHEN A3 IS NULL OR A3 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A3 AS DOUBLE)) THEN TRY_CAST(A3 AS DOUBLE) END AS A3, CASE WHEN A4 IN ('', '?', 'NaN') THEN NULL ELSE A4 END AS A4, CASE WHEN A5 IN ('', '?', 'NaN') THEN NULL ELSE A5 END AS A5, CASE WHEN A6 IN ('', '?', 'NaN') THEN NULL ELSE A6 END AS A6, CASE WHEN A7 IN ('', '?', 'NaN') THEN NULL ELSE A7 END AS A7, CASE WHEN A8 IS NULL OR A8 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A8, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A8 AS DOUBLE)) THEN TRY_CAST(A8 AS DOUBLE) END AS A8, CASE WHEN A9 IN ('', '?', 'NaN') THEN NULL ELSE A9 END AS A9, CASE WHEN A10 IN ('', '?', 'NaN') THEN NULL ELSE A10 END AS A10, CASE WHEN A11 IS NULL OR A11 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A11, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A11 AS DOUBLE)) THEN TRY_CAST(A11 AS DOUBLE) END AS A11, CASE WHEN A12 IN ('', '?', 'NaN') THEN NULL ELSE A12 END AS A12, CASE WHEN A13 IN ('', '?', 'NaN') THEN NULL ELSE A13 END AS A13, CASE WHEN A14 IS NULL OR A14 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A14, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A14 AS DOUBLE)) THEN TRY_CAST(A14 AS DOUBLE) END AS A14, CASE WHEN A15 IS NULL OR A15 IN ('', '?', 'NaN') THEN NULL WHEN regexp_full_match(A15, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(A15 AS DOUBLE)) THEN TRY_CAST(A15 AS DOUBLE) END AS A15, CASE WHEN A16 IN ('', '?', 'NaN') THEN NULL ELSE A16 END AS A16,
    CASE WHEN A16 = '+' THEN 1 WHEN A16 = '-' THEN 0 END AS target
  FROM credit_applications) parsed
GROUP BY branch_id
