"""Jobs over the raw application feed: validation, annotation and feed profiles.

Each row-level job is one projection over the scan (no shuffle) and returns
one row per delivered row; the profiles are single aggregates with partial
aggregation on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.operators import features, ingest, sampling
from creditlake.sources import readers, sinks
from creditlake.spec import RunContext

FEED = "credit_applications"
IDS = ["application_id", "loaded_at"]


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with the declared all-text schema; fails first on absent fields.

    ``spark.creditlake.feed.format`` tells the format of the feed's files: parquet, the
    default, or csv, in which upstream systems deliver them.
    """
    fmt = spark.conf.get("spark.creditlake.feed.format", "parquet")
    path = readers.table_path(data_dir, FEED) if fmt == "parquet" else f"{data_dir}/{FEED}.{fmt}"
    return readers.read_applications(spark, path, fmt)


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row with markers NULL, numerics parsed and the 0/1 target."""
    return ingest.add_binary_label(ingest.cast_numeric_fields(read_feed(spark, data_dir)), bucket=None)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed unchanged, after checking that A1 .. A16 are all present."""
    return read_feed(spark, data_dir)


def read_with_fallback(spark: SparkSession, data_dir: str, fallbacks: tuple[str, ...] = ()) -> DataFrame:
    """The feed from the first readable of ``fallbacks`` then ``data_dir``.

    Adds ``source_path``: the source actually used, for the run's lineage.
    """
    paths = list(fallbacks) + [readers.table_path(data_dir, FEED)]
    df, used = readers.read_with_fallback(spark, paths)
    return df.withColumn("source_path", F.lit(used))


def normalize_missing_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ingest.normalize_missing_markers(read_feed(spark, data_dir))
    return out.select(*IDS, *spec.APPLICANT_FIELDS)


def cast_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ingest.cast_numeric_fields(read_feed(spark, data_dir))
    return out.select(*IDS, *spec.NUMERIC_COLS)


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ingest.add_binary_label(read_feed(spark, data_dir))
    return out.select(*IDS, "A16", "target", "target_bucket")


def invalid_record_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ingest.add_invalid_flag(ingest.add_binary_label(read_feed(spark, data_dir), bucket=None))
    return out.select(*IDS, "target", "invalid_record")


def row_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    out = ingest.add_row_missing_count(ingest.cast_numeric_fields(read_feed(spark, data_dir)))
    return out.select(*IDS, "row_missing_fields")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ids taken at the scan, where they encode the file split and position."""
    return ingest.add_row_ids(read_feed(spark, data_dir)).select(*IDS, "row_id")


def lineage_columns(spark: SparkSession, data_dir: str, ctx: RunContext | None = None) -> DataFrame:
    out = ingest.add_lineage(read_feed(spark, data_dir), ctx or RunContext())
    return out.select(*IDS, "landing_file", "source_file", "ingest_ts", "run_id")


def debt_income_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    out = parsed_feed(spark, data_dir).withColumn("debt_income_ratio_proxy", features.debt_income_ratio())
    return out.select(*IDS, "debt_income_ratio_proxy")


def income_stability_log(spark: SparkSession, data_dir: str) -> DataFrame:
    out = parsed_feed(spark, data_dir).withColumn("income_stability_proxy", features.income_stability())
    return out.select(*IDS, "income_stability_proxy")


def credit_history_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    out = parsed_feed(spark, data_dir).withColumn("has_credit_history_flag", features.credit_history_flag())
    return out.select(*IDS, "has_credit_history_flag")


def high_credit_limit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    out = parsed_feed(spark, data_dir).withColumn("high_credit_limit_flag", features.high_credit_limit_flag())
    return out.select(*IDS, "high_credit_limit_flag")


def replicate_rows(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    return sampling.replicate_rows(read_feed(spark, data_dir).select(*IDS), n)


def facts(spark: SparkSession, data_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Validated fact rows of the whole feed (lazy, nothing written)."""
    return ingest.application_facts(read_feed(spark, data_dir), ctx or RunContext())


def store_facts(spark: SparkSession, fact_rows: DataFrame) -> DataFrame:
    """Write fact rows and their quality summary, and return the stored rows.

    The fact table is partitioned by ``target_bucket``; the one-row quality summary is
    written as JSON lines.  Later steps start from the stored rows and the ids, timestamps
    and run id they carry.
    """
    path = sinks.output_dir(spark, "fact_applications")
    sinks.write_partitioned_parquet(fact_rows, path, "target_bucket")
    stored = spark.read.parquet(path)
    sinks.write_json_lines(ingest.quality_summary(stored), sinks.output_dir(spark, "fact_quality_summary_json"))
    return stored.select(*fact_rows.columns)


def ingest_application_facts(spark: SparkSession, data_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Validate and annotate the feed, write the fact table and its quality summary."""
    return store_facts(spark, facts(spark, data_dir, ctx))


def ingest_csv_files(spark: SparkSession, path: str, ctx: RunContext | None = None) -> DataFrame:
    """The same for applications delivered as CSV files below ``path``, in whatever column order."""
    return store_facts(spark, ingest.application_facts(readers.read_applications(spark, path, "csv"), ctx or RunContext()))


def build_feature_table(spark: SparkSession, data_dir: str, ctx: RunContext | None = None) -> DataFrame:
    """Add the derived features to the stored fact table and write the feature table.

    Reads the fact table back (written by the ingest step of this run),
    projects the features in one pass and overwrites the feature table,
    partitioned by ``target_bucket``.
    """
    stored = ingest_application_facts(spark, data_dir, ctx)
    feats = features.add_derived_features(stored)
    path = sinks.output_dir(spark, "feature_applications")
    sinks.write_partitioned_parquet(feats, path, "target_bucket")
    return spark.read.parquet(path).select(*feats.columns)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality summary of the whole feed, also written as JSON lines."""
    summary = ingest.quality_summary(ingest.add_row_missing_count(parsed_feed(spark, data_dir)))
    path = sinks.output_dir(spark, "quality_summary_json")
    sinks.write_json_lines(summary, path)
    return spark.read.schema(summary.schema).json(path)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and decision profile of the whole feed, also written as CSV."""
    profile = ingest.segment_profile(ingest.add_row_missing_count(parsed_feed(spark, data_dir)))
    return sinks.publish_report(profile, "dashboard1_segment_profile", single_file=True).orderBy(
        F.col("A13").asc_nulls_first(), F.col("target").asc_nulls_first()
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.class_counts(parsed_feed(spark, data_dir).select("target"))


def class_income_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.class_income_mean(parsed_feed(spark, data_dir).select("target", "A15"))


def current_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each application with target, split and derived features."""
    rows = features.current_feature_rows(read_feed(spark, data_dir))
    return rows.select(
        "application_id", "loaded_at", *[f"A{i}" for i in range(1, 16)], "target", "split", *spec.DERIVED_FEATURES
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split of each application's current row (one row per application)."""
    feed = read_feed(spark, data_dir).select("application_id", "loaded_at", "A16")
    current = features.latest_versions(feed)
    labelled = ingest.add_binary_label(current, bucket=None)
    return sampling.add_split(labelled).select("application_id", "target", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold of each training application, balanced within each class."""
    train = training_rows(spark, data_dir, ["application_id", "target"])
    return sampling.stratified_folds(train).select("application_id", "target", "cv_fold")


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of each application, parsed, labelled, split and featurised."""
    return features.current_feature_rows(read_feed(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    rows = model_rows(spark, data_dir).where((F.col("split") == "train") & F.col("target").isNotNull())
    return rows.select(*cols) if cols else rows
