"""Shared-folder lookup, reports and fallback sources."""

from __future__ import annotations

import os

from creditlake.sources import readers, sinks


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, conf, checkpoint):
        self._conf, self._checkpoint = conf, checkpoint
        self.applicationId = "app-1"

    def getConf(self):
        return _Conf(self._conf)

    def getCheckpointDir(self):
        return self._checkpoint


class _Session:
    """A stand-in with just the settings the lookup reads."""

    def __init__(self, sql_conf, context_conf, checkpoint=None):
        self.conf = _Conf(sql_conf)
        self.sparkContext = _Context(context_conf, checkpoint)


def test_shared_folder_lookup_order():
    assert sinks.shared_root(_Session({sinks.OUTPUT_CONF: "/o", "spark.sql.warehouse.dir": "/w"},
                                      {"spark.checkpoint.dir": "/c"})) == "/o"
    assert sinks.shared_root(_Session({"spark.sql.warehouse.dir": "/w"}, {"spark.checkpoint.dir": "/c"})) == "/c"
    assert sinks.shared_root(_Session({"spark.sql.warehouse.dir": "/w"}, {}, checkpoint="/k")) == "/k"
    assert sinks.shared_root(_Session({"spark.sql.warehouse.dir": "/w"}, {})) == "/w"


def test_output_folders_are_fresh_per_call_and_state_is_stable():
    session = _Session({}, {"spark.checkpoint.dir": "/c"})
    assert sinks.output_dir(session, "x") != sinks.output_dir(session, "x")
    assert sinks.state_dir(session, "s", "/data/a") == sinks.state_dir(session, "s", "/data/a")
    assert sinks.state_dir(session, "s", "/data/a") != sinks.state_dir(session, "s", "/data/b")


def test_report_rows_keep_their_text(spark):
    cells = [" padded ", "", None, 'say "hi", twice', "two\nlines", "back\\slash"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "id int, A13 string")
    assert [r.A13 for r in sinks.publish_report(df, "text_report", single_file=True).orderBy("id").collect()] == cells


def test_fallback_passes_over_any_unreadable_source(spark, small_dir, scratch_dir):
    corrupt = os.path.join(scratch_dir, "corrupt.parquet")
    with open(corrupt, "w") as file:
        file.write("not parquet, on purpose")
    good = readers.table_path(small_dir, "credit_applications")
    _, used = readers.read_with_fallback(spark, ["hdfs://no-such-host.invalid/feed", corrupt, good])
    assert used == good


def test_partitioned_tables_are_written_without_sorting_a_task_share(spark, scratch_dir):
    rows = spark.range(0, 3000, 1, 1).selectExpr("id", "id % 3 AS bucket")
    before = spark.conf.get(sinks.WRITERS_CONF)
    path = sinks.write_partitioned_parquet(rows, os.path.join(scratch_dir, "table"), "bucket")
    plans = spark._jsparkSession.sharedState().statusStore().executionsList()
    assert "Sort" not in plans.last().physicalPlanDescription()
    assert spark.read.parquet(path).groupBy("bucket").count().collect() and spark.conf.get(sinks.WRITERS_CONF) == before
