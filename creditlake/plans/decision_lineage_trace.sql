-- DuckDB reference for the job of the same name, over model_predictions and credit_applications.
WITH decisions AS (
  SELECT * FROM model_predictions
  QUALIFY row_number() OVER (PARTITION BY run_id, model_name, application_id) = 1
),
parsed AS (
  SELECT application_id, loaded_at, landing_file,
    CASE WHEN regexp_full_match(A15, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A15 AS DOUBLE) END AS A15,
    CASE WHEN regexp_full_match(A3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(A3 AS DOUBLE) END AS A3,
    CASE WHEN A13 NOT IN ('', '?', 'NaN') THEN A13 END AS A13
  FROM credit_applications
  QUALIFY row_number() OVER (PARTITION BY application_id, loaded_at) = 1
),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY loaded_at) AS n FROM parsed
),
later AS (
  SELECT d.run_id, d.model_name, d.application_id, count(v.n) AS n
  FROM decisions d LEFT JOIN versions v ON v.application_id = d.application_id AND v.loaded_at > d.scored_at
  GROUP BY ALL
)
SELECT d.run_id, d.model_name, d.application_id, d.scored_at,
  v.loaded_at AS version_loaded_at, v.landing_file, CAST(v.n AS INTEGER) AS version_number,
  CAST(later.n AS INTEGER) AS later_versions,
  CASE WHEN v.n IS NOT NULL THEN d.A15 IS NOT DISTINCT FROM v.A15 AND d.A3 IS NOT DISTINCT FROM v.A3
    AND d.A13 IS NOT DISTINCT FROM v.A13 END AS inputs_match
FROM decisions d
ASOF LEFT JOIN versions v ON v.application_id = d.application_id AND d.scored_at >= v.loaded_at
JOIN later ON later.run_id = d.run_id AND later.model_name = d.model_name AND later.application_id = d.application_id
