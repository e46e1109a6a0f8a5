"""Streaming ingest of the application feed and running data-quality views.

* :func:`start_fact_ingest` appends parsed, annotated fact rows to a Parquet
  table partitioned by target.  The file sink commits each micro-batch in its
  metadata log together with the checkpointed source offsets, so every input
  row lands exactly once, whatever stops and restarts happen.
* :func:`start_running_aggregate` keeps an aggregate (the quality summary or
  the segment profile) in the checkpointed state store and rewrites its
  complete result after each micro-batch; a restart resumes from the stored
  state, so nothing is counted twice.

* :func:`start_scoring` appends a decision for every landed row, by a saved model.

Rows may arrive late: the fact sink appends whatever arrives, and the
aggregates are global (no event-time window), so late rows are counted
whenever they come.  Their state is bounded by the number of groups, not by
the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlake import spec
from creditlake.operators import features, ingest, modeling, preprocess
from creditlake.sources.readers import APPLICATION_SCHEMA

FACT_COLUMNS = (
    ["application_id", "loaded_at"]
    + spec.APPLICANT_FIELDS
    + ["target", "row_missing_fields", "invalid_record", "ingest_ts", "run_id"]
)


def read_feed_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
                     files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of newly landed Parquet files, with the declared schema."""
    reader = spark.readStream.schema(APPLICATION_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def stream_facts(feed: DataFrame, run_id: str) -> DataFrame:
    """Parsed, labelled and annotated fact rows of a streaming feed.

    ``ingest_ts`` is the micro-batch time; ``run_id`` names the query run.
    """
    parsed = ingest.add_binary_label(ingest.cast_numeric_fields(feed), bucket=None)
    annotated = ingest.add_invalid_flag(ingest.add_row_missing_count(parsed))
    out = annotated.withColumns({"ingest_ts": F.current_timestamp(), "run_id": F.lit(run_id)})
    return out.select(*FACT_COLUMNS).withColumn("target_bucket", F.col("target"))


def start_fact_ingest(feed: DataFrame, table_path: str, checkpoint: str, run_id: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append fact rows to ``table_path`` (partitioned by ``target_bucket``)."""
    writer = (
        stream_facts(feed, run_id)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("target_bucket")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_path)


def start_running_aggregate(aggregate: DataFrame, table_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep ``aggregate`` in checkpointed state and rewrite its full result after each batch.

    Each micro-batch writes the complete current result with an overwrite, so
    replaying a batch after a failure writes the same table again.
    """

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def quality_aggregate(feed: DataFrame) -> DataFrame:
    """The one-row quality summary over a streaming feed."""
    parsed = ingest.add_row_missing_count(ingest.add_binary_label(ingest.cast_numeric_fields(feed), bucket=None))
    return ingest.quality_summary(parsed)


def segment_aggregate(feed: DataFrame) -> DataFrame:
    """The per segment and target profile over a streaming feed (unsorted)."""
    parsed = ingest.add_row_missing_count(ingest.add_binary_label(ingest.cast_numeric_fields(feed), bucket=None))
    return parsed.groupBy("A13", "target").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("row_missing_fields").alias("avg_missing_fields"),
        F.avg("A15").alias("avg_income_proxy"),
        F.avg("A3").alias("avg_debt_proxy"),
    )


def start_scoring(feed: DataFrame, model: PipelineModel, table_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append a decision for every landed row to ``table_path``, from its own fields alone.

    The model carries its training statistics, so a row is scored without any other row.
    """
    parsed = ingest.add_binary_label(ingest.cast_numeric_fields(feed), bucket=None)
    inputs = preprocess.model_input(features.add_derived_features(parsed, lineage_step=None))
    writer = (
        modeling.score(model, inputs, keep=(spec.KEY_COL, spec.VERSION_COL, "target"))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_path)


def run_to_completion(start: Callable[[], StreamingQuery], restarts: int = 1) -> None:
    """Run a query until it has caught up, then stop and restart it ``restarts`` times.

    Each restart resumes from the checkpoint; with no new input it commits
    nothing, which is the no-loss, no-duplicate property in practice.
    """
    for _ in range(1 + restarts):
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
