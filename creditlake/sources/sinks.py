"""Writers for fact tables, JSON summaries, dashboard CSVs and fitted models.

Outputs go under one shared folder per Spark application, below the folder the
cluster names in ``spark.creditlake.output.dir`` or, when that is unset,
``spark.checkpoint.dir`` and then ``spark.sql.warehouse.dir``.  On a cluster
these are on shared storage.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.creditlake.output.dir"
STATE_CONF = "spark.creditlake.state.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session.

    In order: ``spark.creditlake.output.dir``, ``spark.checkpoint.dir`` (or the
    context's checkpoint folder), then ``spark.sql.warehouse.dir``, where the
    session writes its managed tables.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            f"No shared output folder: set {OUTPUT_CONF} or spark.checkpoint.dir on the session"
        )
    return root


def _app_root(spark: SparkSession) -> tuple[str, object]:
    root = shared_root(spark)
    join = posixpath.join if "://" in root else os.path.join
    return join(root, f"creditlake-{spark.sparkContext.applicationId}"), join


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one call's output ``name``.

    Every call writes its own folder, so a result read back from an earlier
    call stays valid when the job runs again, and concurrent calls never
    overwrite each other.
    """
    base, join = _app_root(spark)
    return join(base, name, fresh_name())


def fresh_name() -> str:
    """A folder name that no other call has; later ones sort last."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def state_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """The stable folder of state that later calls continue from.

    Stream sinks and checkpoints, merged tables and appended measurements live here.
    State built from a ``source`` is kept per source, so each source resumes where it
    left off.  ``spark.creditlake.state.dir`` names a lasting folder, from which a
    restarted application goes on; without it the state lasts as long as the application.
    """
    base, join = _app_root(spark)
    base = spark.conf.get(STATE_CONF, None) or base
    if source is not None:
        name = f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    return join(base, name)


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders of completely written tables that match a path pattern, the oldest name first.

    Spark marks a table when its write has ended, so one that was interrupted is passed over.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().toString() for status in found or [])


METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"
#: Bytes of code beyond which the JVM only interprets a method.
COMPILED_BYTES = 8000


@contextmanager
def compiled(spark: SparkSession):
    """Run steps over wide rows in methods that the JVM compiles.

    Spark joins the projections of a step into one method.  Parsing, encoding and scoring all
    applicant fields makes it so long that the JVM interprets it for every row; within this
    context Spark runs such steps in several shorter methods instead.
    """
    before = spark.conf.get(METHOD_CONF)
    spark.conf.set(METHOD_CONF, str(min(int(before), COMPILED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(METHOD_CONF, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and read it back.

    Steps that use the rows several times then start from these files, not from the raw feed.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitioned_parquet(df: DataFrame, path: str, partition_by: str, writers: int = 8) -> str:
    """Overwrite a Parquet table partitioned by ``partition_by``, a column of few values.

    Each task keeps a file open per value, so it writes rows as they come and does not hold its
    whole share to sort it first.  Beyond ``writers`` values Spark sorts the remaining rows.
    """
    conf = df.sparkSession.conf
    before = conf.get(WRITERS_CONF)
    conf.set(WRITERS_CONF, str(writers))
    try:
        df.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    finally:
        conf.set(WRITERS_CONF, before)
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    """Overwrite a JSON-lines dataset."""
    df.write.mode("overwrite").json(path)
    return path


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Overwrite a CSV dataset with a header row.

    ``single_file`` coalesces to one task; use it only for aggregated tables
    whose size does not grow with the input (dashboard tables).
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def publish_report(df: DataFrame, name: str, single_file: bool = False) -> DataFrame:
    """Write a report as CSV and return its rows.

    The rows are computed once, into a Parquet copy that the CSV file is written from and
    the result is read from, so text keeps its spaces, line breaks and empty cells.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(f"{path}-rows")
    rows = df.sparkSession.read.schema(df.schema).parquet(f"{path}-rows")
    write_csv_report(rows, path, single_file)
    return rows


def save_model(model, path: str) -> str:
    """Save a fitted MLlib model or pipeline, replacing an earlier save."""
    model.write().overwrite().save(path)
    return path
