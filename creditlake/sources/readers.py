"""Readers for the application feed and the other tables of a data folder.

The feed is read with a declared schema: identifiers and timestamps typed, all
applicant fields as text exactly as delivered.  Parsing happens later, in one
projection, so that a malformed cell never fails the scan.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake import spec

# Declared layout of the raw feed: every applicant field is text.
APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("landing_file", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in spec.APPLICANT_FIELDS]
    + [T.StructField("officer_note", T.StringType())]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(columns: Sequence[str], required: Sequence[str] = spec.REQUIRED_COLS) -> None:
    """Raise one ``ValueError`` naming every required column that is absent."""
    present = set(columns)
    absent = [c for c in required if c not in present]
    if absent:
        raise ValueError(f"the application feed lacks the columns {absent}")


def _declared(df: DataFrame) -> DataFrame:
    """Cast the known columns to the declared types; extra columns pass through."""
    declared = {f.name: f.dataType for f in APPLICATION_SCHEMA.fields}
    return df.select(
        [df[c].try_cast(declared[c]).alias(c) if c in declared else df[c] for c in df.columns]
    )


SOURCE_COLUMN = "_source_file"


def _csv_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Line break and column names of a CSV file, from its first line."""
    names = spark.read.option("header", True).option("lineSep", "\n").option("escape", '"').csv(file).columns
    crlf = bool(names) and names[-1].endswith("\r")
    return ("\r\n" if crlf else "\n", *(name.rstrip("\r") for name in names))


def read_csv_files(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """All CSV files below a folder, every column as text and known by its name in the header.

    Files may order their columns differently and may lack optional ones.  Cells keep their
    text exactly, line breaks included; an empty cell is NULL.  A file that lacks a required
    column is an error before any row is read.  Rows of different headers lose Spark's own file
    metadata when they are put together, so ``_source_file`` then names the file of each row.

    The headers are read first, a line of each file; files with the same header are then read
    together.  Declared columns come first, then others by name.  A file is read by one task, as a quoted line break may stand anywhere in it.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: _csv_header(spark, file), files))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        by_header.setdefault(header, []).append(file)
    if not by_header:
        raise ValueError(f"no CSV file below {path}")
    parts = []
    for (line_break, *names), own in by_header.items():
        require_columns(names, required)
        reader = spark.read.options(header=True, multiLine=True, escape='"', lineSep=line_break)
        rows = reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in names])).csv(own)
        cells = [F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in names]
        source = [F.col("_metadata.file_path").alias(SOURCE_COLUMN)] if len(by_header) > 1 else []
        parts.append(rows.select(*cells, *source))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    declared = [c for c in APPLICATION_SCHEMA.names if c in rows.columns]
    return rows.select(*declared, *sorted(set(rows.columns) - set(declared)))


def read_applications(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    required: Sequence[str] = spec.REQUIRED_COLS,
) -> DataFrame:
    """Read the application feed with the declared schema.

    The column check runs on file metadata (Parquet footer or CSV header)
    before any row is read, and names every absent column in one error.  CSV files
    are read by :func:`read_csv_files`.
    """
    if fmt == "csv":
        raw = read_csv_files(spark, path, required)
    else:
        raw = spark.read.format(fmt).load(path)
        require_columns(raw.columns, required)
    return _declared(raw)


def read_with_fallback(
    spark: SparkSession,
    paths: Sequence[str],
    fmt: str = "parquet",
    required: Sequence[str] = spec.REQUIRED_COLS,
) -> tuple[DataFrame, str]:
    """Read the first readable source of an ordered list.

    Returns the DataFrame and the path actually used.  A source of
    which no row can be read, for whatever reason, is skipped; a source that exists but lacks
    required columns is an error, not a reason to fall back.  When no source
    can be read, the last error is raised.
    """
    last_error: Exception | None = None
    for path in paths:
        try:
            found = read_applications(spark, path, fmt=fmt, required=required)
            found.limit(1).collect()
            return found, path
        except (PySparkException, Py4JJavaError) as err:
            last_error = err
    if last_error is None:
        raise ValueError("no source paths given")
    raise last_error
