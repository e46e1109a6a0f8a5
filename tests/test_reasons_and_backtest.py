"""Reasons for refusals, and models retrained quarter by quarter."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.operators import features
from creditlake.plans import feed_jobs, model_jobs
from tests.oracle import duckdb_frame

QUARTER_COUNTS = """
WITH versions AS (
  SELECT *, date_trunc('quarter', loaded_at) AS quarter_start, min(loaded_at) OVER (PARTITION BY application_id) AS first_at
  FROM credit_applications QUALIFY row_number() OVER (PARTITION BY application_id, loaded_at) = 1
),
tests AS (
  SELECT quarter_start, count(*) AS test_rows FROM versions WHERE loaded_at = first_at AND A16 IN ('+', '-') GROUP BY ALL
),
known AS (
  SELECT t.quarter_start, v.application_id, arg_max(coalesce(v.A16, ''), v.loaded_at) AS last_label
  FROM tests t JOIN versions v ON v.loaded_at < t.quarter_start GROUP BY ALL
)
SELECT CAST(quarter_start AS DATE) AS quarter_start, count(*) AS training_rows, any_value(test_rows) AS test_rows
FROM known JOIN tests USING (quarter_start) WHERE last_label IN ('+', '-')
GROUP BY quarter_start HAVING count(DISTINCT last_label) = 2 ORDER BY quarter_start
"""


def test_contributions_add_up_to_the_score(spark, small_dir):
    by_application = defaultdict(list)
    for row in model_jobs.refusal_reasons(spark, small_dir).collect():
        by_application[row.application_id].append(row)
    assert by_application
    for rows in by_application.values():
        assert {r.field for r in rows} == set(spec.FEATURE_FIELDS) and len(rows) == 15
        p = rows[0].probability
        assert p <= 0.5
        assert math.log(p / (1 - p)) == pytest.approx(rows[0].mean_log_odds + sum(r.contribution for r in rows), abs=1e-6)
        lowering = sorted((r.contribution, int(r.field[1:]), r.reason_rank) for r in rows if r.contribution < 0)
        assert [rank for *_, rank in lowering] == list(range(1, len(lowering) + 1))
        assert all(r.reason_rank is None for r in rows if r.contribution >= 0)
    scored = model_jobs.logistic_regression_fit(spark, small_dir).where("prediction = 0").collect()
    assert {r.application_id for r in scored} <= set(by_application)
    for r in scored:
        assert by_application[r.application_id][0].probability == pytest.approx(r.probability, abs=1e-9)


def test_equal_values_contribute_equally(spark, small_dir):
    found = model_jobs.refusal_reasons(spark, small_dir).where("field in ('A9', 'A14', 'A15')")
    cells = feed_jobs.model_rows(spark, small_dir).select(
        "application_id", *(F.col(c).cast("string") for c in ("A9", "A14", "A15"))
    ).unpivot(["application_id"], ["A9", "A14", "A15"], "field", "value")
    spread = found.join(cells, ["application_id", "field"]).groupBy("field", "value").agg(
        (F.max("contribution") - F.min("contribution")).alias("spread")
    )
    assert spread.where("spread > 1e-9").count() == 0


def test_backtest_counts_and_laws(spark, small_dir):
    rows = model_jobs.retraining_backtest(spark, small_dir).orderBy("quarter_start").collect()
    want = duckdb_frame(QUARTER_COUNTS, small_dir)
    assert [(str(r.quarter_start), r.training_rows, r.test_rows) for r in rows] == [
        (str(q)[:10], n, m) for q, n, m in want.itertuples(index=False, name=None)
    ]
    assert len(rows) > 2 and rows[0].auc == rows[0].frozen_auc
    assert all(r.auc > 0.7 and 0.5 < r.accuracy <= 1 for r in rows)
    assert any(r.auc != r.frozen_auc for r in rows[1:])


def test_version_spans_give_the_latest_version_at_any_time(spark, small_dir):
    feed = feed_jobs.read_feed(spark, small_dir)
    spans = features.version_spans(feed.union(feed)).cache()
    versions = features.distinct_versions(feed)
    assert spans.count() == versions.count()
    for day in ("2025-07-01", "2026-03-01"):
        then = F.lit(day).cast("timestamp")
        expected = features.latest_versions(versions.where(F.col("loaded_at") < then))
        found = spans.where((F.col("loaded_at") < then) & (F.coalesce("next_version", then) >= then)).select(*expected.columns)
        assert expected.count() == found.count() > 0
        assert expected.exceptAll(found).count() == 0
    assert spans.where("is_first").count() == feed.select("application_id").distinct().count()
