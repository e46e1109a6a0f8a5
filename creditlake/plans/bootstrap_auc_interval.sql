-- DuckDB reference for the job of the same name, over model_predictions.
WITH cutoffs AS (
  SELECT k, floor(pow(2, 32) * sum(exp(-1) / factorial(CAST(k2 AS INTEGER))))::BIGINT AS cut
  FROM range(9) a(k), range(9) b(k2) WHERE k2 <= k GROUP BY k
),
test AS (
  SELECT run_id, model_name, application_id, target, probability FROM model_predictions
  WHERE eval_set = 'test' AND target IS NOT NULL AND probability IS NOT NULL
),
groups AS (SELECT DISTINCT run_id, model_name FROM model_predictions WHERE eval_set = 'test'),
hashed AS (
  SELECT t.*, r.rep,
    CAST(('0x' || substr(md5('boot:' || CAST(r.rep AS VARCHAR) || ':' || CAST(t.application_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h
  FROM test t, range(400) r(rep)
),
weighted AS (
  SELECT h.run_id, h.model_name, h.rep, h.target, h.probability,
    (SELECT count(*) FROM cutoffs c WHERE c.cut <= h.h) AS w
  FROM hashed h
),
per_score AS (
  SELECT run_id, model_name, rep, probability,
    sum(CASE WHEN target = 1 THEN w ELSE 0 END) AS wp, sum(CASE WHEN target = 0 THEN w ELSE 0 END) AS wn
  FROM weighted GROUP BY run_id, model_name, rep, probability
),
ranked AS (
  SELECT *, sum(wn) OVER (PARTITION BY run_id, model_name, rep ORDER BY probability) AS cwn FROM per_score
),
per_rep AS (
  SELECT run_id, model_name, rep, sum(wp) AS WP, sum(wn) AS WN, sum(wp * (cwn - wn / 2.0)) AS s
  FROM ranked GROUP BY run_id, model_name, rep
),
kept AS (SELECT run_id, model_name, s / (WP * WN) AS auc FROM per_rep WHERE WP > 0 AND WN > 0),
summary AS (
  SELECT run_id, model_name, CAST(count(*) AS INT) AS replicates,
    quantile_cont(auc, 0.025) AS low, quantile_cont(auc, 0.5) AS median, quantile_cont(auc, 0.975) AS high
  FROM kept GROUP BY run_id, model_name
)
SELECT g.run_id, g.model_name, coalesce(s.replicates, 0) AS replicates, s.low, s.median, s.high
FROM groups g LEFT JOIN summary s USING (run_id, model_name)
