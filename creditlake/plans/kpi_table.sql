-- DuckDB reference for the job of the same name, over model_predictions and model_fits.
WITH conf AS (
  SELECT run_id, model_name, eval_set,
    CAST(count(*) FILTER (WHERE target = 1 AND prediction = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE target = 0 AND prediction = 1) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE target = 0 AND prediction = 0) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE target = 1 AND prediction = 0) AS BIGINT) AS fn
  FROM model_predictions GROUP BY run_id, model_name, eval_set
),
wide AS (SELECT run_id, model_name, eval_set, CAST(3000 * tp - 5000 * fp - 1000 * fn AS DOUBLE) AS expected_profit, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1, tp, fp, tn, fn FROM conf)
SELECT run_id, model_name, eval_set, metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT run_id, model_name, eval_set, 'expected_profit' AS metric, expected_profit AS value FROM wide UNION ALL
  SELECT run_id, model_name, eval_set, 'precision', precision FROM wide UNION ALL
  SELECT run_id, model_name, eval_set, 'recall', recall FROM wide UNION ALL
  SELECT run_id, model_name, eval_set, 'f1', f1 FROM wide UNION ALL
  SELECT run_id, model_name, eval_set, 'tp', tp FROM wide UNION ALL
  SELECT run_id, model_name, eval_set, 'fp', fp FROM wide UNION ALL
  SELECT run_id, model_name, eval_set, 'tn', tn FROM wide UNION ALL
  SELECT run_id, model_name, eval_set, 'fn', fn FROM wide)
