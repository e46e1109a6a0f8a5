-- DuckDB reference for the job of the same name, over the raw feed registered as credit_applications.
SELECT application_id, loaded_at,
  CASE WHEN A1 IN ('', '?', 'NaN') THEN NULL ELSE A1 END AS A1,
  CASE WHEN A2 IN ('', '?', 'NaN') THEN NULL ELSE A2 END AS A2,
  CASE WHEN A3 IN ('', '?', 'NaN') THEN NULL ELSE A3 END AS A3,
  CASE WHEN A4 IN ('', '?', 'NaN') THEN NULL ELSE A4 END AS A4,
  CASE WHEN A5 IN ('', '?', 'NaN') THEN NULL ELSE A5 END AS A5,
  CASE WHEN A6 IN ('', '?', 'NaN') THEN NULL ELSE A6 END AS A6,
  CASE WHEN A7 IN ('', '?', 'NaN') THEN NULL ELSE A7 END AS A7,
  CASE WHEN A8 IN ('', '?', 'NaN') THEN NULL ELSE A8 END AS A8,
  CASE WHEN A9 IN ('', '?', 'NaN') THEN NULL ELSE A9 END AS A9,
  CASE WHEN A10 IN ('', '?', 'NaN') THEN NULL ELSE A10 END AS A10,
  CASE WHEN A11 IN ('', '?', 'NaN') THEN NULL ELSE A11 END AS A11,
  CASE WHEN A12 IN ('', '?', 'NaN') THEN NULL ELSE A12 END AS A12,
  CASE WHEN A13 IN ('', '?', 'NaN') THEN NULL ELSE A13 END AS A13,
  CASE WHEN A14 IN ('', '?', 'NaN') THEN NULL ELSE A14 END AS A14,
  CASE WHEN A15 IN ('', '?', 'NaN') THEN NULL ELSE A15 END AS A15,
  CASE WHEN A16 IN ('', '?', 'NaN') THEN NULL ELSE A16 END AS A16
FROM credit_applications
