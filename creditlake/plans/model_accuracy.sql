-- DuckDB reference for the job of the same name, over model_predictions and model_fits.
WITH acc AS (
  SELECT run_id, model_name, eval_set,
    CAST(count(*) FILTER (WHERE target IS NOT NULL) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE target IS NOT NULL AND prediction = target) AS DOUBLE)
      / nullif(count(*) FILTER (WHERE target IS NOT NULL), 0) AS accuracy
  FROM model_predictions GROUP BY run_id, model_name, eval_set
)
SELECT * FROM acc
