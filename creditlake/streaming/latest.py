"""Merge feed batches into a table holding the latest version of each application.

The table is Parquet, partitioned by a hash bucket of the key.  A merge reads
only the buckets for which the batch has news (partition pruning), keeps the latest
version per key over old and new rows, stores them as a compressed table of
their own, and overwrites just those buckets from it (dynamic partition overwrite).
Versions compare by ``loaded_at``, so a batch that arrives late never
replaces a later version, and merging the same batch again changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.operators import features, ingest
from creditlake.sources import sinks

BUCKET = "key_bucket"
LATEST_COLUMNS = (
    ["application_id", "branch_id", "submitted_at", "loaded_at"]
    + spec.APPLICANT_FIELDS
    + ["target", "row_missing_fields"]
)


def prepare_batch(raw: DataFrame, num_buckets: int) -> DataFrame:
    """Latest version per key within the batch, parsed, with its key bucket."""
    current = features.latest_versions(raw.select(*LATEST_COLUMNS[:4], *spec.APPLICANT_FIELDS))
    parsed = ingest.add_row_missing_count(ingest.add_binary_label(ingest.cast_numeric_fields(current), bucket=None))
    return parsed.select(*LATEST_COLUMNS).withColumn(
        BUCKET, F.pmod(F.xxhash64(F.col(spec.KEY_COL)), F.lit(num_buckets)).cast("int")
    )


def _existing(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path)
    except AnalysisException:
        return None


def merge_latest(spark: SparkSession, batch: DataFrame, table_path: str, num_buckets: int = 64) -> None:
    """Insert new applications and replace older versions in the table at ``table_path``."""
    incoming = prepare_batch(batch, num_buckets)
    existing = _existing(spark, table_path)
    if existing is not None:
        known = existing.select(spec.KEY_COL, F.col(spec.VERSION_COL).alias("known"))
        news = F.col("known").isNull() | (F.col(spec.VERSION_COL) > F.col("known"))
        incoming = incoming.join(known, spec.KEY_COL, "left").where(news).drop("known")
        touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
        if not touched:
            return
        incoming = incoming.unionByName(existing.where(F.col(BUCKET).isin(touched)).select(*incoming.columns))
    # The table's own files are among the input, so the merged rows are stored apart before it is overwritten.
    merged = sinks.stored(features.latest_versions(incoming), "merged_applications")
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(table_path)
    )


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*LATEST_COLUMNS)
