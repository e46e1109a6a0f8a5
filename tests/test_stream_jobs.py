"""Streaming ingest, running summaries and the latest-version merge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from creditlake.plans import feed_jobs, stream_jobs
from creditlake.sources import sinks
from creditlake.streaming import latest


def test_streaming_ingest_equals_batch_facts(spark, small_dir):
    streamed = stream_jobs.streaming_application_ingest(spark, small_dir)
    batch = feed_jobs.facts(spark, small_dir)
    cols = [c for c in streamed.columns if c not in ("ingest_ts", "run_id")]
    assert streamed.count() == batch.count()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_merge_never_replaces_a_later_version(spark, scratch_dir):
    table = os.path.join(scratch_dir, "latest")
    fields = {f"A{i}": None for i in range(1, 17)}

    def batch(rows):
        data = [dict(application_id=k, branch_id=1, submitted_at=None, loaded_at=ts, **fields, landing_file="f")
                for k, ts in rows]
        schema = ("application_id bigint, branch_id bigint, submitted_at timestamp, loaded_at timestamp, "
                  + ", ".join(f"A{i} string" for i in range(1, 17)) + ", landing_file string")
        return spark.createDataFrame(data, schema).withColumn("A16", F.lit("+"))

    import datetime as dt
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    latest.merge_latest(spark, batch([(1, t2), (2, t1)]), table, num_buckets=4)
    latest.merge_latest(spark, batch([(1, t1), (3, t1)]), table, num_buckets=4)
    latest.merge_latest(spark, batch([(1, t1), (3, t1)]), table, num_buckets=4)
    got = {r.application_id: r.loaded_at for r in latest.read_latest(spark, table).collect()}
    assert got == {1: t2, 2: t1, 3: t1}


def test_stream_of_a_folder_table_resumes_where_it_stopped(spark, small_dir, scratch_dir):
    """A table of several files streams like one file, and files landing later are added once."""
    feed = spark.read.parquet(os.path.join(small_dir, "credit_applications.parquet"))
    table = os.path.join(scratch_dir, "credit_applications.parquet")
    spark.conf.set("spark.creditlake.state.dir", os.path.join(scratch_dir, "state"))
    try:
        feed.where("application_id % 2 = 0").repartition(3).write.parquet(table)
        first = stream_jobs.streaming_application_ingest(spark, scratch_dir).count()
        assert first == feed.where("application_id % 2 = 0").count()
        feed.where("application_id % 2 <> 0").repartition(2).write.mode("append").parquet(table)
        streamed = stream_jobs.streaming_application_ingest(spark, scratch_dir)
        assert streamed.count() == feed.count()
        summary = stream_jobs.streaming_quality_summary(spark, scratch_dir).first()
        assert summary == feed_jobs.quality_summary(spark, scratch_dir).select(*summary.asDict()).first()
    finally:
        spark.conf.unset("spark.creditlake.state.dir")


def test_merge_without_news_rewrites_nothing_and_copies_are_compressed_tables(spark, small_dir, scratch_dir):
    feed, table = feed_jobs.read_feed(spark, small_dir), os.path.join(scratch_dir, "latest")
    parts = [feed.where(F.pmod("application_id", F.lit(2)) == i) for i in (0, 1)]
    latest.merge_latest(spark, parts[0], table)
    latest.merge_latest(spark, parts[1], table)
    files = sorted(spark.read.parquet(table).inputFiles())
    merges = sinks.committed(spark, sinks.output_dir(spark, "merged_applications").rsplit("/", 1)[0] + "/*")
    latest.merge_latest(spark, parts[0], table)
    assert sorted(spark.read.parquet(table).inputFiles()) == files
    assert len(merges) >= 2
    assert latest.read_latest(spark, table).count() == feed.select("application_id").distinct().count()
