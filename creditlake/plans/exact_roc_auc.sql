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
)
SELECT * FROM auc
