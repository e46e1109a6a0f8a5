-- DuckDB reference for the job of the same name, over model_predictions and model_fits.
WITH conf AS (
  SELECT run_id, model_name, eval_set,
    CAST(count(*) FILTER (WHERE target = 1 AND prediction = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE target = 0 AND prediction = 1) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE target = 0 AND prediction = 0) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE target = 1 AND prediction = 0) AS BIGINT) AS fn
  FROM model_predictions GROUP BY run_id, model_name, eval_set
)
SELECT * FROM conf
