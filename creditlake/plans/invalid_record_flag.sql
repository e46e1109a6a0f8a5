-- DuckDB reference for the job of the same name, over the raw feed registered as credit_applications.
SELECT application_id, loaded_at, target, target IS NULL AS invalid_record
FROM (SELECT application_id, loaded_at, CASE WHEN A16 = '+' THEN 1 WHEN A16 = '-' THEN 0 END AS target
      FROM credit_applications) labelled
