"""Values of written tables and reports, compared with the jobs that compute their parts."""

from __future__ import annotations

import pytest

from creditlake.plans import feed_jobs


def test_lineage_names_each_rows_file_and_one_run(spark, small_dir):
    rows = feed_jobs.lineage_columns(spark, small_dir)
    feed = feed_jobs.read_feed(spark, small_dir).select("application_id", "loaded_at", "landing_file")
    assert rows.select(*feed.columns).exceptAll(feed).count() == 0 and rows.count() == feed.count()
    stamps = rows.select("source_file", "ingest_ts", "run_id").distinct().collect()
    assert len(stamps) == 1 and stamps[0].source_file.endswith("credit_applications.parquet")
    assert stamps[0].ingest_ts is not None and stamps[0].run_id


def test_feature_table_holds_the_derived_features(spark, small_dir):
    table = feed_jobs.build_feature_table(spark, small_dir)
    assert table.count() == feed_jobs.read_feed(spark, small_dir).count()
    for job in (feed_jobs.debt_income_ratio, feed_jobs.income_stability_log, feed_jobs.credit_history_flag,
                feed_jobs.high_credit_limit_flag):
        alone = job(spark, small_dir)
        assert table.select(*alone.columns).exceptAll(alone).count() == 0
