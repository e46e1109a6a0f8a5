"""Monitoring jobs over the feed and the stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import decisions, features, ingest, monitoring, preprocess, quarantine, selection, stability
from creditlake.plans import evaluation_jobs, feed_jobs
from creditlake.sources import sinks


def branch_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality and approval rate of every branch's deliveries."""
    parsed = ingest.add_row_missing_count(feed_jobs.parsed_feed(spark, data_dir))
    return monitoring.branch_quality_profile(parsed)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows land late, and how late, per load month."""
    feed = feed_jobs.read_feed(spark, data_dir).select("loaded_at", "submitted_at")
    return monitoring.late_arrival_profile(feed)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability against observed approval rate, per model and probability decile."""
    return monitoring.calibration_table(evaluation_jobs.read_predictions(spark, data_dir))


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with several versions: did the label, limit or income change?"""
    parsed = feed_jobs.parsed_feed(spark, data_dir).select("application_id", "loaded_at", "target", "A14", "A15")
    return monitoring.resubmission_changes(parsed)


def threshold_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected profit of each run's selected model on its test rows at thresholds 0.05 to 0.95."""
    scored = evaluation_jobs.read_predictions(spark, data_dir)
    test = selection.selected_rows(scored, selection.select_best_model(scored), "test")
    return monitoring.threshold_profit_curve(test)


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate and completeness of each segment, month by month."""
    parsed = ingest.add_row_missing_count(feed_jobs.parsed_feed(spark, data_dir))
    return monitoring.segment_drift(parsed)


def decision_lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application version and landing file behind every stored decision."""
    return decisions.trace_decisions(evaluation_jobs.read_predictions(spark, data_dir), feed_jobs.parsed_feed(spark, data_dir))


def current_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions measured again with the labels known today."""
    return decisions.reevaluate(evaluation_jobs.read_predictions(spark, data_dir), feed_jobs.parsed_feed(spark, data_dir))


def segment_cutoff_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most profitable approval cut-off of every segment, also written as CSV."""
    cutoffs = decisions.segment_cutoffs(evaluation_jobs.read_predictions(spark, data_dir))
    return sinks.publish_report(cutoffs, "segment_cutoff_recommendations", single_file=True)


def officer_note_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share, length and script of officer notes per branch and decision."""
    return decisions.officer_note_profile(feed_jobs.parsed_feed(spark, data_dir))


def winner_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run's selected model decides better than the others, or was only luckier."""
    return decisions.winner_significance(evaluation_jobs.read_predictions(spark, data_dir))


def field_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each applicant field has moved from the training data, month by month."""
    versions = sinks.stored(features.distinct_versions(feed_jobs.read_feed(spark, data_dir)), "versions")
    train = sinks.stored(preprocess.training_only(features.current_feature_rows(versions)), "training_rows")
    return stability.field_stability(ingest.cast_numeric_fields(versions), train)


def unreadable_cell_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable cells of the feed with their landing files, kept in a table of their own."""
    return sinks.stored(quarantine.unreadable_cells(feed_jobs.read_feed(spark, data_dir)), "unreadable_cells")
