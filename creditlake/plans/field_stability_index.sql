-- DuckDB reference for the stability index of each applicant field and load month, over the raw feed.
WITH versions AS (
  SELECT * FROM credit_applications QUALIFY row_number() OVER (PARTITION BY application_id, loaded_at) = 1
),
latest AS (
  SELECT application_id, max(loaded_at) AS loaded_at FROM versions GROUP BY application_id
),
marked AS (
  SELECT v.*, CAST(date_trunc('month', v.loaded_at) AS DATE) AS load_month,
    l.loaded_at IS NOT NULL AND A16 IN ('+', '-')
      AND CAST('0x' || substr(md5('split:' || CAST(v.application_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 7000 AS in_training
  FROM versions v LEFT JOIN latest l USING (application_id, loaded_at)
),
cells AS (
  SELECT load_month, coalesce(in_training, false) AS in_training, field, raw
  FROM marked UNPIVOT INCLUDE NULLS (raw FOR field IN (A1, A2, A3, A4, A5, A6, A7, A8, A9, A10, A11, A12, A13, A14, A15))
),
parsed AS (
  SELECT load_month, in_training, field, field IN ('A2', 'A3', 'A8', 'A11', 'A14', 'A15') AS is_number,
    CASE WHEN raw NOT IN ('', '?', 'NaN') THEN raw END AS txt,
    CASE WHEN is_number AND regexp_full_match(raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND isfinite(TRY_CAST(raw AS DOUBLE))
      THEN TRY_CAST(raw AS DOUBLE) END AS number
  FROM cells
),
cuts AS (
  SELECT field, quantile_disc(number, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
  FROM parsed WHERE in_training AND number IS NOT NULL GROUP BY field
),
binned AS (
  SELECT load_month, in_training, field, CASE WHEN is_number
    THEN CASE WHEN number IS NOT NULL THEN '=' || len(list_filter(list_distinct(coalesce(cuts, [])), lambda c: c < number)) END
    ELSE '=' || txt END AS bin
  FROM parsed LEFT JOIN cuts USING (field)
),
months AS (
  SELECT load_month, field, count(*) AS records, count(*) FILTER (WHERE bin IS NULL) / count(*) AS missing_share
  FROM binned GROUP BY ALL
),
bins AS (SELECT DISTINCT field, bin FROM binned),
month_bins AS (SELECT load_month, field, bin, count(*) AS n FROM binned GROUP BY ALL),
training_bins AS (SELECT field, bin, count(*) AS n FROM binned WHERE in_training GROUP BY ALL),
shares AS (
  SELECT m.load_month, m.field, m.records, m.missing_share,
    greatest(coalesce(b.n, 0) / m.records, 0.0001) AS m,
    greatest(coalesce(t.n, 0) / (SELECT sum(n) FROM training_bins WHERE field = 'A1'), 0.0001) AS t
  FROM months m JOIN bins USING (field)
  LEFT JOIN month_bins b ON b.load_month = m.load_month AND b.field = m.field AND b.bin IS NOT DISTINCT FROM bins.bin
  LEFT JOIN training_bins t ON t.field = m.field AND t.bin IS NOT DISTINCT FROM bins.bin
)
SELECT load_month, field, records, missing_share, sum((m - t) * ln(m / t)) AS psi FROM shares GROUP BY ALL
