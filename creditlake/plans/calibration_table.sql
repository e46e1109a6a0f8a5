-- DuckDB reference for the calibration table of stored predictions.
SELECT run_id, model_name, eval_set,
  CAST(least(greatest(floor(probability * 10), 0), 9) AS INT) AS bin,
  CAST(count(*) AS BIGINT) AS rows, avg(probability) AS mean_probability, avg(CAST(target AS DOUBLE)) AS observed_rate
FROM model_predictions
WHERE target IS NOT NULL AND probability IS NOT NULL
GROUP BY ALL
