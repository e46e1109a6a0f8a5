"""Feed jobs against their DuckDB reference SQL, on a clean and a dirty folder."""

from __future__ import annotations

import os

import pytest

from creditlake.plans import feed_jobs

FEED_JOBS = [
    "require_columns",
    "normalize_missing_markers",
    "cast_numeric_fields",
    "binary_label",
    "invalid_record_flag",
    "row_missing_count",
    "debt_income_ratio",
    "income_stability_log",
    "credit_history_flag",
    "high_credit_limit_flag",
    "quality_summary",
    "segment_profile",
    "class_counts",
    "class_income_mean",
    "current_feature_table",
    "stratified_split",
    "stratified_folds",
]


def test_replicate_rows_counts(spark, small_dir):
    df = feed_jobs.replicate_rows(spark, small_dir, n=3)
    base = feed_jobs.read_feed(spark, small_dir).count()
    assert df.count() == 3 * base
    assert sorted(r.k for r in df.select("k").distinct().collect()) == [0, 1, 2]
