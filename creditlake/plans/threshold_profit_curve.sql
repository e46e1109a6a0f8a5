-- DuckDB reference for the profit-by-threshold curve of each run's selected model on its test rows.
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
)
, best_rows AS (
  SELECT p.* FROM model_predictions p JOIN best b USING (run_id, model_name)
  WHERE p.eval_set = 'test' AND p.target IS NOT NULL AND p.probability IS NOT NULL
),
cuts AS (SELECT round(0.05 * i, 2) AS threshold FROM range(1, 20) r(i)),
counts AS (
  SELECT r.run_id, r.model_name, c.threshold,
    CAST(count(*) FILTER (WHERE r.target = 1 AND r.probability >= c.threshold) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE r.target = 0 AND r.probability >= c.threshold) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE r.target = 0 AND r.probability < c.threshold) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE r.target = 1 AND r.probability < c.threshold) AS BIGINT) AS fn
  FROM best_rows r, cuts c GROUP BY r.run_id, r.model_name, c.threshold
)
SELECT run_id, model_name, threshold, tp, fp, tn, fn, CAST(3000 * tp - 5000 * fp - 1000 * fn AS DOUBLE) AS expected_profit
FROM counts
