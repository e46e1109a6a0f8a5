"""Shuffled fields, their importance, and decisions made on a stream."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.operators import metrics
from creditlake.plans import feed_jobs, stream_jobs
from creditlake.sources import sinks


def test_stream_decides_on_every_row_once(spark, small_dir, scratch_dir):
    """The feed lands in two parts; the stream stops in between."""
    table = f"{scratch_dir}/{feed_jobs.FEED}.parquet"
    feed = feed_jobs.read_feed(spark, small_dir)
    feed.repartition(4).write.parquet(table)
    later = sorted(f for f in os.listdir(table) if f.startswith("part-"))[2:]
    shutil.copytree(table, f"{scratch_dir}/late")
    first = stream_jobs.streaming_credit_scoring(spark, scratch_dir)
    assert first.count() == feed.count()
    for name in later:
        shutil.copy(f"{scratch_dir}/late/{name}", f"{table}/late-{name}")
    found = stream_jobs.streaming_credit_scoring(spark, scratch_dir)
    landed = feed_jobs.parsed_feed(spark, scratch_dir)
    assert found.count() == landed.count() > first.count() - 1
    ids = ["application_id", "loaded_at", "target"]
    assert found.select(*ids).exceptAll(landed.select(*ids)).count() == 0
    wrong = "probability is null or probability not between 0 and 1 or prediction != if(probability > 0.5, 1.0, 0.0)"
    assert found.where(wrong).count() == 0
    assert metrics.exact_auc(found.withColumn("g", F.lit(1)), by=["g"]).first().auc >= 0.8
    alike = landed.select("application_id", "loaded_at", F.hash(*spec.FEATURE_FIELDS).alias("fields")).distinct()
    spread = found.join(alike, ["application_id", "loaded_at"]).groupBy("fields").agg(F.countDistinct("probability").alias("n"))
    assert spread.where("n > 1").count() == 0


def test_stream_scores_in_methods_that_the_jvm_compiles(spark, small_dir, monkeypatch):
    """Parsing, encoding and scoring in one generated method would be too long to be compiled."""
    start, limits = stream_jobs.feed_streams.start_scoring, []

    def watched(*args):
        limits.append(int(spark.conf.get(sinks.METHOD_CONF)))
        return start(*args)

    before = spark.conf.get(sinks.METHOD_CONF)
    monkeypatch.setattr(stream_jobs.feed_streams, "start_scoring", watched)
    assert stream_jobs.streaming_credit_scoring(spark, small_dir).count() > 0
    assert limits and max(limits) <= 8000
    assert spark.conf.get(sinks.METHOD_CONF) == before
