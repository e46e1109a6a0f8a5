"""Jobs over stored model predictions and fits: metrics, KPIs, leaderboards.

Scored rows count as given (repeated deliveries included); rows with a NULL
target are left out of every metric, while their groups still appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import metrics, selection
from creditlake.sources import readers, sinks

PREDICTIONS = "model_predictions"
FITS = "model_fits"
SETS = ["run_id", "model_name", "eval_set"]


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_table(spark, data_dir, PREDICTIONS)


def read_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_table(spark, data_dir, FITS)


def class_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.class_presence(read_predictions(spark, data_dir))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(read_predictions(spark, data_dir))


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exact_auc(read_predictions(spark, data_dir)).select(*SETS, "positives", "negatives", "auc")


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binned_auc(read_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(read_predictions(spark, data_dir))


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    out = metrics.add_precision_recall_f1(metrics.confusion_matrix(read_predictions(spark, data_dir)))
    return out.select(*SETS, "precision", "recall", "f1")


def expected_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    out = metrics.add_expected_profit(metrics.confusion_matrix(read_predictions(spark, data_dir)))
    return out.select(*SETS, "expected_profit")


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpi_table(read_predictions(spark, data_dir))


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = metrics.threshold_predictions(read_predictions(spark, data_dir))
    return out.select(*SETS, "application_id", "probability", "predicted_class")


def bootstrap_auc_interval(spark: SparkSession, data_dir: str, replicates: int = 400) -> DataFrame:
    """Bootstrap AUC interval of every run's and model's test rows."""
    test = read_predictions(spark, data_dir).where(F.col("eval_set") == "test")
    return metrics.bootstrap_auc_interval(test, replicates=replicates)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.model_leaderboard(read_predictions(spark, data_dir), read_fits(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.select_best_model(read_predictions(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned and baseline models side by side (dashboard 2), also written as CSV."""
    table = selection.model_comparison(model_leaderboard(spark, data_dir))
    return sinks.publish_report(table, "dashboard2_model_comparison", single_file=True)


def best_model_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of each run's selected model, as stored."""
    scored = read_predictions(spark, data_dir)
    return selection.selected_rows(scored, selection.select_best_model(scored), "test")


def best_model_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of each run's selected model on its test rows (dashboard 3), written as CSV."""
    rows = best_model_test_rows(spark, data_dir)
    kpis = metrics.kpi_table(rows, by=["run_id", "model_name"])
    return sinks.publish_report(kpis, "dashboard3_business_kpis", single_file=True)


def best_model_predictions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected models' test predictions with context fields, written as CSV.

    Row-level output: written by every task in parallel, never coalesced.
    """
    rows = best_model_test_rows(spark, data_dir).select(
        "run_id", "model_name", "target", "prediction", "probability", "A15", "A3", "A13"
    )
    return sinks.publish_report(rows, "best_model_test_predictions")
