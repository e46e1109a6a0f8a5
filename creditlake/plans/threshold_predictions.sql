-- DuckDB reference for the job of the same name, over model_predictions and model_fits.
SELECT run_id, model_name, eval_set, application_id, probability,
  CAST(CASE WHEN probability >= 0.5 THEN 1 WHEN probability < 0.5 THEN 0 END AS INT) AS predicted_class
FROM model_predictions
