-- DuckDB reference for the comparison of each selected model with the others, over model_predictions.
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
judged AS (
  SELECT run_id, model_name, application_id, any_value(coalesce(prediction = target, false)) AS is_right
  FROM model_predictions WHERE eval_set = 'test' AND target IS NOT NULL GROUP BY ALL
),
counts AS (
  SELECT s.run_id, s.model_name AS selected_model, o.model_name AS other_model,
    count(*) FILTER (WHERE s.is_right AND o.is_right) AS both_right,
    count(*) FILTER (WHERE s.is_right AND NOT o.is_right) AS only_selected_right,
    count(*) FILTER (WHERE NOT s.is_right AND o.is_right) AS only_other_right,
    count(*) FILTER (WHERE NOT s.is_right AND NOT o.is_right) AS both_wrong
  FROM judged s JOIN best USING (run_id, model_name)
  JOIN judged o ON o.run_id = s.run_id AND o.application_id = s.application_id AND o.model_name <> s.model_name
  GROUP BY ALL
)
SELECT *, coalesce((only_selected_right - only_other_right) ** 2 / nullif(only_selected_right + only_other_right, 0), 0.0) AS statistic,
  statistic > 3.841 AS is_significant
FROM counts
