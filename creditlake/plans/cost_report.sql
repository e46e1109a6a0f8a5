-- DuckDB reference for the job of the same name, over scaling_measurements.
WITH m AS (SELECT DISTINCT ON (run_id, scaling_type, resource_level) * FROM scaling_measurements),
costed AS (
  SELECT *, resource_level * elapsed_seconds / 3600.0 * 0.20 AS estimated_cost_usd,
    CASE WHEN rows_processed = 0 THEN NULL ELSE resource_level * elapsed_seconds / 3600.0 * 0.20 / (rows_processed / 10000.0) END AS cost_per_10k_rows_usd
  FROM m
),
speed AS (
  SELECT run_id, scaling_type, resource_level,
    CASE WHEN scaling_type = 'strong' AND elapsed_seconds <> 0 THEN
      arg_min(elapsed_seconds, resource_level) OVER (PARTITION BY run_id, scaling_type) / elapsed_seconds END AS speedup,
    CASE WHEN scaling_type = 'weak' AND elapsed_seconds IS NOT NULL THEN rows_processed / greatest(elapsed_seconds, 0.000001) END AS rows_per_second
  FROM m
)
SELECT run_id, scaling_type, resource_level, estimated_cost_usd, cost_per_10k_rows_usd FROM costed
