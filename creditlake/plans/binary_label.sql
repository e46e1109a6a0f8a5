-- DuckDB reference for the job of the same name, over the raw feed registered as credit_applications.
SELECT application_id, loaded_at, A16,
  CASE WHEN A16 = '+' THEN 1 WHEN A16 = '-' THEN 0 END AS target,
  CASE WHEN A16 = '+' THEN 1 WHEN A16 = '-' THEN 0 END AS target_bucket
FROM credit_applications
