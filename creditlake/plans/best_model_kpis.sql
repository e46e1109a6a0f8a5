-- DuckDB reference for the job of the same name, over model_predictions and model_fits.
WITH groups AS (
  SELECT run_id, model_name, eval_set,
    CAST(count(*) FILTER (WHERE target = 1 AND probability IS NOT NULL) AS BIGINT) AS positives,
    CAST(count(*) FILTER (WHERE target = 0 AND probability IS NOT NULL) AS BIGINT) AS negatives
  FROM model_predictions GROUP BY run_id, model_name, eval_set
),
pos AS (SELECT run_id, model_name, eval_set, probability FROM model_predictions WHERE target = 1 AND probability IS NOT NULL),
neg AS (SELECT run_id, model_name, eval_set, probability FROM model_predictions WHERE target = 0 AND probability IS NOT NULL),
pairs AS (
  SELECT pos.run_id, pos.model_name, pos.eval_set,
    sum(CASE WHEN pos.probability > neg.probability THEN 1.0 WHEN pos.probability = neg.probability THEN 0.5 ELSE 0.0 END) AS won
  FROM pos JOIN neg USING (run_id, model_name, eval_set)
  GROUP BY pos.run_id, pos.model_name, pos.eval_set
),
auc AS (
  SELECT g.run_id, g.model_name, g.eval_set, g.positives, g.negatives,
    CASE WHEN g.positives > 0 AND g.negatives > 0 THEN p.won / (g.positives * g.negatives) END AS auc
  FROM groups g LEFT JOIN pairs p USING (run_id, model_name, eval_set)
),
acc AS (
  SELECT run_id, model_name, eval_set,
    CAST(count(*) FILTER (WHERE target IS NOT NULL) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE target IS NOT NULL AND prediction = target) AS DOUBLE)
      / nullif(count(*) FILTER (WHERE target IS NOT NULL), 0) AS accuracy
  FROM model_predictions GROUP BY run_id, model_name, eval_set
),
metric AS (
  SELECT auc.run_id, auc.model_name, coalesce(auc.auc, acc.accuracy) AS selection_metric
  FROM auc JOIN acc USING (run_id, model_name, eval_set) WHERE auc.eval_set = 'validation'
),
best AS (
  SELECT run_id, model_name, selection_metric FROM metric
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY selection_metric DESC NULLS LAST, model_name) = 1
),
rows AS (SELECT p.* FROM model_predictions p JOIN best b USING (run_id, model_name) WHERE p.eval_set = 'test'),
conf AS (
  SELECT run_id, model_name,
    CAST(count(*) FILTER (WHERE target = 1 AND prediction = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE target = 0 AND prediction = 1) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE target = 0 AND prediction = 0) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE target = 1 AND prediction = 0) AS BIGINT) AS fn
  FROM rows GROUP BY run_id, model_name
),
wide AS (SELECT run_id, model_name, CAST(3000 * tp - 5000 * fp - 1000 * fn AS DOUBLE) AS expected_profit, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1, tp, fp, tn, fn FROM conf)
SELECT run_id, model_name, metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT run_id, model_name, 'expected_profit' AS metric, expected_profit AS value FROM wide UNION ALL
  SELECT run_id, model_name, 'precision', precision FROM wide UNION ALL
  SELECT run_id, model_name, 'recall', recall FROM wide UNION ALL
  SELECT run_id, model_name, 'f1', f1 FROM wide UNION ALL
  SELECT run_id, model_name, 'tp', tp FROM wide UNION ALL
  SELECT run_id, model_name, 'fp', fp FROM wide UNION ALL
  SELECT run_id, model_name, 'tn', tn FROM wide UNION ALL
  SELECT run_id, model_name, 'fn', fn FROM wide)
