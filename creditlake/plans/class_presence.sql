-- DuckDB reference for the job of the same name, over model_predictions and model_fits.
SELECT run_id, model_name, eval_set, (count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0) AS has_both_classes
FROM model_predictions GROUP BY run_id, model_name, eval_set
