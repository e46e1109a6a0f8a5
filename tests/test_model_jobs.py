"""Laws of the trained models: probabilities, classes, quality, reloads, tuning winners."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlake.operators import metrics
from creditlake.plans import model_jobs


def _auc(df):
    return metrics.exact_auc(df.withColumn("g", F.lit(1)), by=["g"]).first().auc


@pytest.mark.parametrize("name", ["logistic_regression_fit", "random_forest_fit", "gradient_boosted_trees_fit"])
def test_single_fit_laws(spark, small_dir, name):
    out = getattr(model_jobs, name)(spark, small_dir)
    rows = out.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rows)
    assert {r.split for r in rows} <= {"validation", "test"}
    assert _auc(out.where(F.col("split") == "test")) >= 0.80
    again = {r.application_id: r.probability for r in out.collect()}
    assert again == {r.application_id: r.probability for r in rows}


def test_tuning_grid_and_winners(spark, small_dir):
    table = model_jobs.cross_validated_tuning(spark, small_dir).collect()
    assert len(table) == 12
    for name in ("logistic_regression", "random_forest", "gbt_classifier"):
        points = [r for r in table if r.model_name == name]
        assert len(points) == 4 and sum(r.is_best for r in points) == 1
        best = next(r for r in points if r.is_best)
        assert best.mean_fold_auc == max(r.mean_fold_auc for r in points)
        assert all(0.0 <= r.mean_fold_auc <= 1.0 for r in points)


def test_baselines_report_three_models(spark, small_dir):
    rows = model_jobs.baseline_models(spark, small_dir).collect()
    assert sorted(r.model for r in rows) == ["sk_gradient_boosting", "sk_logistic", "sk_random_forest"]
    for r in rows:
        assert r.test_auc >= 0.75 and 0.0 <= r.test_accuracy <= 1.0 and r.training_seconds > 0


def test_partitions_take_more_rows_over_very_many():
    sizes = (1_000, 9_000, 130_000, 800_000, 5_000_000, 80_000_000)
    assert [model_jobs.training_partitions(n) for n in sizes] == [1, 2, 4, 16, 20, 320]
