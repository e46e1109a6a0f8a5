-- DuckDB reference for the job of the same name, over model_predictions.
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
chosen AS (
  SELECT p.* FROM model_predictions p JOIN best USING (run_id, model_name)
  WHERE p.target IS NOT NULL AND p.probability IS NOT NULL
),
validation AS (SELECT * FROM chosen WHERE eval_set = 'validation'),
cutoffs AS (
  SELECT DISTINCT run_id, model_name, A13, probability AS cutoff FROM validation
  UNION ALL SELECT DISTINCT run_id, model_name, A13, NULL FROM validation
),
profits AS (
  SELECT c.run_id, c.model_name, c.A13, c.cutoff, r.eval_set,
    sum(CASE WHEN coalesce(r.probability >= c.cutoff, false) THEN if(r.target = 1, 3000.0, -5000.0)
      ELSE if(r.target = 1, -1000.0, 0.0) END)::DOUBLE AS profit,
    sum(CASE WHEN r.probability >= 0.5 THEN if(r.target = 1, 3000.0, -5000.0)
      ELSE if(r.target = 1, -1000.0, 0.0) END)::DOUBLE AS default_profit
  FROM cutoffs c JOIN chosen r ON r.run_id = c.run_id AND r.A13 IS NOT DISTINCT FROM c.A13
  GROUP BY ALL
),
picked AS (
  SELECT * FROM profits WHERE eval_set = 'validation'
  QUALIFY row_number() OVER (PARTITION BY run_id, A13 ORDER BY profit DESC, cutoff DESC NULLS FIRST) = 1
)
SELECT p.run_id, p.model_name, p.A13, p.cutoff, p.profit AS validation_profit, t.profit AS test_profit,
  t.default_profit AS default_test_profit
FROM picked p LEFT JOIN profits t ON t.eval_set = 'test' AND t.run_id = p.run_id
  AND t.A13 IS NOT DISTINCT FROM p.A13 AND t.cutoff IS NOT DISTINCT FROM p.cutoff
