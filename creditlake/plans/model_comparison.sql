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
fits AS (SELECT DISTINCT ON (run_id, model_name) run_id, model_name, training_seconds, model_path FROM model_fits),
models AS (SELECT DISTINCT run_id, model_name FROM model_predictions),
board AS (
  SELECT m.run_id, m.model_name,
    max(CASE WHEN auc.eval_set = 'validation' THEN auc.auc END) AS validation_auc,
    max(CASE WHEN auc.eval_set = 'test' THEN auc.auc END) AS test_auc,
    max(CASE WHEN acc.eval_set = 'validation' THEN acc.accuracy END) AS validation_accuracy,
    max(CASE WHEN acc.eval_set = 'test' THEN acc.accuracy END) AS test_accuracy
  FROM models m
  LEFT JOIN auc ON auc.run_id = m.run_id AND auc.model_name = m.model_name
  LEFT JOIN acc ON acc.run_id = auc.run_id AND acc.model_name = auc.model_name AND acc.eval_set = auc.eval_set
  GROUP BY m.run_id, m.model_name
),
leaderboard AS (
  SELECT b.*, f.training_seconds, f.model_path FROM board b LEFT JOIN fits f USING (run_id, model_name)
)
SELECT run_id, model_name AS model, validation_auc AS validation_metric, test_auc AS test_metric,
  validation_accuracy, test_accuracy, training_seconds
FROM leaderboard
