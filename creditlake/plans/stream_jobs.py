"""Streaming and merge jobs over the application feed of a data folder.

Each streaming job runs its query until it has caught up with the landed
files, stops it, and starts it again from the checkpoint (which then finds no
new input), before returning the sink's contents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import modeling
from creditlake.plans import feed_jobs, model_jobs, staged_run
from creditlake.sources import readers, sinks
from creditlake.streaming import feed_streams, latest

FEED_FILE = f"{feed_jobs.FEED}.parquet"


FILES_CONF = "spark.creditlake.stream.files"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as a stream of its files, whether the table is one file or a folder of files.

    A batch takes up to ``spark.creditlake.stream.files`` files, 1,000 by default.
    """
    files = int(spark.conf.get(FILES_CONF, "1000"))
    table = readers.table_path(data_dir, feed_jobs.FEED)
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return feed_streams.read_feed_stream(spark, table, files_per_trigger=files)
    return feed_streams.read_feed_stream(spark, data_dir, FEED_FILE, files_per_trigger=files)


def streaming_application_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously append the feed's fact rows to a table partitioned by target."""
    table = sinks.state_dir(spark, "streams/fact_applications", data_dir)
    checkpoint = sinks.state_dir(spark, "streams/fact_applications_checkpoint", data_dir)
    run_id = str(uuid.uuid4())
    feed_streams.run_to_completion(
        lambda: feed_streams.start_fact_ingest(_feed(spark, data_dir), table, checkpoint, run_id)
    )
    return spark.read.parquet(table).select(*feed_streams.FACT_COLUMNS)


def streaming_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the one-row quality summary current while the feed streams in."""
    table = sinks.state_dir(spark, "streams/quality_summary", data_dir)
    checkpoint = sinks.state_dir(spark, "streams/quality_summary_checkpoint", data_dir)
    feed_streams.run_to_completion(
        lambda: feed_streams.start_running_aggregate(
            feed_streams.quality_aggregate(_feed(spark, data_dir)), table, checkpoint
        )
    )
    return spark.read.parquet(table)


def streaming_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per segment and decision profile current while the feed streams in."""
    table = sinks.state_dir(spark, "streams/segment_profile", data_dir)
    checkpoint = sinks.state_dir(spark, "streams/segment_profile_checkpoint", data_dir)
    feed_streams.run_to_completion(
        lambda: feed_streams.start_running_aggregate(
            feed_streams.segment_aggregate(_feed(spark, data_dir)), table, checkpoint
        )
    )
    return spark.read.parquet(table).orderBy(F.col("A13").asc_nulls_first(), F.col("target").asc_nulls_first())


def streaming_credit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide on every application as it lands, by a logistic regression saved before the stream starts.

    The model is fitted once for a feed.  A restarted stream goes on with the same one, so rows
    with equal fields get equal probabilities whenever they land.
    """
    state = sinks.state_dir(spark, "streams/credit_scoring", data_dir)

    def saved_model() -> DataFrame:
        paths = model_jobs.fit_and_save(spark, model_jobs.model_rows(spark, data_dir), ["logistic_regression"])
        return spark.createDataFrame([*paths.items()], "model_name string, path string")

    path = staged_run.stage(spark, state, "model", saved_model).first().path
    table = f"{state}/decisions"
    with sinks.compiled(spark):
        feed_streams.run_to_completion(
            lambda: feed_streams.start_scoring(
                _feed(spark, data_dir), modeling.load_pipeline(path), table, f"{state}/decisions_checkpoint"
            )
        )
    return spark.read.parquet(table)


def upsert_latest_applications(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the feed, in landing-file batches applied out of order, into a latest-version table.

    The feed is cut into ``batches`` parts by a hash of the landing file; the
    parts are merged last-first, and the first part is merged a second time,
    which must change nothing.
    """
    feed = feed_jobs.read_feed(spark, data_dir)
    part = F.pmod(F.xxhash64("landing_file"), F.lit(batches))
    table = sinks.state_dir(spark, "latest_applications", data_dir)
    order = list(range(batches - 1, -1, -1)) + [batches - 1]
    for b in order:
        latest.merge_latest(spark, feed.where(part == b), table)
    # A snapshot of the merged table: later merges rewrite its files.
    snapshot = sinks.output_dir(spark, "latest_applications_snapshot")
    latest.read_latest(spark, table).write.parquet(snapshot)
    return spark.read.parquet(snapshot)
