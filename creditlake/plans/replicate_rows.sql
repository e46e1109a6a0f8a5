-- DuckDB reference for the job of the same name, over the raw feed registered as credit_applications.
SELECT application_id, loaded_at, CAST(k AS BIGINT) AS k
FROM credit_applications, range(200) AS copies(k)
