-- DuckDB reference for the cells of the raw feed that cannot be read.
WITH versions AS (
  SELECT *, count(*) OVER (PARTITION BY application_id, loaded_at) AS deliveries FROM credit_applications
  QUALIFY row_number() OVER (PARTITION BY application_id, loaded_at) = 1
),
cells AS (
  UNPIVOT versions ON A2, A3, A8, A11, A14, A15, A9, A10, A12, A16 INTO NAME field VALUE raw_value
),
judged AS (
  SELECT *, CASE
    WHEN field = 'A16' THEN CASE WHEN raw_value NOT IN ('+', '-') THEN 'label' END
    WHEN field IN ('A9', 'A10', 'A12') THEN CASE WHEN raw_value NOT IN ('t', 'f') THEN 'flag' END
    WHEN NOT (regexp_full_match(raw_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND coalesce(isfinite(TRY_CAST(raw_value AS DOUBLE)), false)) THEN 'number' END AS reason
  FROM cells WHERE raw_value NOT IN ('', '?', 'NaN')
)
SELECT application_id, loaded_at, landing_file, field, raw_value, reason, deliveries FROM judged WHERE reason IS NOT NULL
