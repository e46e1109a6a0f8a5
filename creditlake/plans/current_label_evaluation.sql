-- DuckDB reference for the job of the same name, over model_predictions and credit_applications.
WITH latest AS (
  SELECT application_id, CAST(CASE A16 WHEN '+' THEN 1 WHEN '-' THEN 0 END AS INTEGER) AS current_target
  FROM credit_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY loaded_at DESC) = 1
),
scored AS (
  SELECT p.run_id, p.model_name, p.eval_set, p.target, p.prediction, p.probability, l.current_target
  FROM model_predictions p LEFT JOIN latest l USING (application_id)
),
labels AS (
  SELECT run_id, model_name, eval_set, 'stored' AS kind, target AS y, prediction, probability FROM scored
  UNION ALL
  SELECT run_id, model_name, eval_set, 'current', current_target, prediction, probability FROM scored
),
auc AS (
  SELECT a.run_id, a.model_name, a.eval_set, a.kind,
    avg(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS auc
  FROM labels a JOIN labels b USING (run_id, model_name, eval_set, kind)
  WHERE a.y = 1 AND b.y = 0 AND a.probability IS NOT NULL AND b.probability IS NOT NULL
  GROUP BY ALL
),
accuracy AS (
  SELECT run_id, model_name, eval_set, kind, avg(CASE WHEN prediction = y THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM labels WHERE y IS NOT NULL GROUP BY ALL
),
counts AS (
  SELECT run_id, model_name, eval_set, count(*) AS records,
    count(*) FILTER (WHERE target IS NULL AND current_target IS NOT NULL) AS labels_gained,
    count(*) FILTER (WHERE target IS NOT NULL AND current_target IS NULL) AS labels_lost,
    count(*) FILTER (WHERE target <> current_target) AS labels_changed
  FROM scored GROUP BY ALL
)
SELECT c.*, s.auc AS stored_auc, n.auc AS current_auc, sa.accuracy AS stored_accuracy, na.accuracy AS current_accuracy
FROM counts c
LEFT JOIN auc s ON s.kind = 'stored' AND (s.run_id, s.model_name, s.eval_set) = (c.run_id, c.model_name, c.eval_set)
LEFT JOIN auc n ON n.kind = 'current' AND (n.run_id, n.model_name, n.eval_set) = (c.run_id, c.model_name, c.eval_set)
LEFT JOIN accuracy sa ON sa.kind = 'stored' AND (sa.run_id, sa.model_name, sa.eval_set) = (c.run_id, c.model_name, c.eval_set)
LEFT JOIN accuracy na ON na.kind = 'current' AND (na.run_id, na.model_name, na.eval_set) = (c.run_id, c.model_name, c.eval_set)
