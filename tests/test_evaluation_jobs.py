"""Prediction, leaderboard and scaling jobs against their DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from creditlake.plans import evaluation_jobs

EVALUATION_JOBS = [
    "class_presence",
    "model_accuracy",
    "exact_roc_auc",
    "confusion_matrix",
    "precision_recall_f1",
    "expected_profit",
    "kpi_table",
    "threshold_predictions",
    "model_leaderboard",
    "select_best_model",
    "model_comparison",
    "best_model_kpis",
    "best_model_predictions_export",
    "bootstrap_auc_interval",
]


def test_binned_auc_is_close_to_exact(spark, medium_dir):
    exact = {(r.run_id, r.model_name, r.eval_set): r.auc for r in evaluation_jobs.exact_roc_auc(spark, medium_dir).collect()}
    binned = evaluation_jobs.binned_roc_auc(spark, medium_dir).collect()
    assert len(binned) == len(exact)
    for r in binned:
        e = exact[(r.run_id, r.model_name, r.eval_set)]
        if e is None:
            assert r.auc is None
        else:
            assert abs(r.auc - e) <= 0.005
