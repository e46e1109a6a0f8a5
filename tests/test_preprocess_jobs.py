"""Preprocessing jobs against their DuckDB reference SQL, plus fold and leakage properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from creditlake.operators import preprocess
from creditlake.plans import model_jobs

PREPROCESS_JOBS = [
    "impute_mean",
    "impute_median",
    "impute_mode",
    "index_categories",
    "one_hot_encode",
    "aligned_dummies",
    "preprocess_fit",
]


def test_approx_median_is_a_central_training_value(spark, small_dir):
    rows = model_jobs.model_rows(spark, small_dir)
    train = preprocess.training_only(rows)
    approx = preprocess.fit_approx_medians(train)
    for col, m in approx.items():
        values = [r[0] for r in train.select(col).where(F.col(col).isNotNull()).collect()]
        below = sum(v < m for v in values) / len(values)
        above = sum(v > m for v in values) / len(values)
        assert below <= 0.51 and above <= 0.51, (col, m, below, above)


def test_exact_median_of_small_sets(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (4.0, 5.0), (8.0, 7.0)], "x double, y double")
    medians = preprocess.fit_exact_medians(df, ["x", "y"])
    assert medians == {"x": 3.0, "y": 5.0}


def test_modes_break_ties_by_smallest_text_and_default_to_missing(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), ("T", None)], "c string, d string")
    assert preprocess.fit_modes(df, ["c", "d"]) == {"c": "a", "d": "missing"}


def test_statistics_ignore_held_out_rows(spark, small_dir):
    rows = model_jobs.model_rows(spark, small_dir)
    means = preprocess.fit_means(preprocess.training_only(rows))
    shifted = rows.withColumn("A2", F.when(F.col("split") != "train", F.lit(1e9)).otherwise(F.col("A2")))
    assert preprocess.fit_means(preprocess.training_only(shifted)) == means


def test_assembled_vector_layout(spark, small_dir):
    feats = model_jobs.assemble_features(spark, small_dir)
    means = model_jobs.impute_mean(spark, small_dir)
    hot = model_jobs.one_hot_encode(spark, small_dir)
    widths = {r.column_name: r.width for r in hot.select("column_name", "width").distinct().collect()}
    order = ["A1", "A4", "A5", "A6", "A7", "A9", "A10", "A12", "A13"]
    row = feats.orderBy("application_id").first()
    mean_row = means.where(F.col("application_id") == row.application_id).first()
    assert len(row.features) == 10 + sum(widths.values())
    assert row.features[:10] == pytest.approx([mean_row[i] for i in range(2, 12)])
    positions = {r.column_name: r.hot_position for r in hot.where(F.col("application_id") == row.application_id).collect()}
    offset = 10
    for c in order:
        block = row.features[offset: offset + widths[c]]
        assert block == [1.0 if i == positions[c] else 0.0 for i in range(widths[c])]
        offset += widths[c]
