-- DuckDB reference for the job of the same name, over credit_applications.
WITH notes AS (
  SELECT branch_id,
    CAST(CASE A16 WHEN '+' THEN 1 WHEN '-' THEN 0 END AS INTEGER) AS target,
    CASE WHEN officer_note NOT IN ('', '?', 'NaN') THEN officer_note END AS note
  FROM credit_applications
)
SELECT branch_id, target, count(*) AS records, count(note) / count(*) AS note_share,
  quantile_cont(length(note)::DOUBLE, 0.25) AS length_p25,
  quantile_cont(length(note)::DOUBLE, 0.5) AS length_p50,
  quantile_cont(length(note)::DOUBLE, 0.75) AS length_p75,
  count(*) FILTER (WHERE strlen(note) > length(note)) / nullif(count(note), 0) AS non_ascii_share
FROM notes GROUP BY branch_id, target
