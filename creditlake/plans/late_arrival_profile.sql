-- DuckDB reference for the late-arrival profile of the raw feed per load month.
WITH d AS (
  SELECT date_trunc('month', loaded_at) AS load_month, submitted_at,
    (epoch_us(loaded_at) - epoch_us(submitted_at)) / 1e6 AS delay
  FROM credit_applications
)
SELECT load_month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE submitted_at IS NULL) AS BIGINT) AS rows_without_submission,
  CAST(count(*) FILTER (WHERE delay > 86400) AS BIGINT) AS late_rows,
  avg(delay) / 3600.0 AS avg_delay_hours, max(delay) / 86400.0 AS max_delay_days
FROM d GROUP BY load_month
