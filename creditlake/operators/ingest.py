"""Validation and annotation of the raw application feed.

Each step is a single projection over the scan, so Catalyst collapses them into
one codegen stage: no step shuffles, and one output row is produced per input
row (repeated deliveries stay repeated).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.functions import binary_target, missing_count, null_markers, parse_decimal
from creditlake.sources.readers import SOURCE_COLUMN
from creditlake.spec import DEFAULT_SPEC, ColumnSpec, RunContext


def normalize_missing_markers(df: DataFrame, s: ColumnSpec = DEFAULT_SPEC) -> DataFrame:
    """Turn marker cells (null, empty, ``?``, ``NaN``) into NULL in every applicant field.

    Other values are kept exactly, including padding, case and spaces.
    """
    return df.withColumns({c: null_markers(c, s.markers) for c in s.applicant_fields})


def cast_numeric_fields(df: DataFrame, s: ColumnSpec = DEFAULT_SPEC) -> DataFrame:
    """Normalise markers, then parse the numeric fields to double.

    A plain decimal number parses (``00202`` is 202.0); anything else, or a
    non-finite value, is NULL.  Text fields keep their exact text.
    """
    parsed = {c: null_markers(c, s.markers) for c in s.applicant_fields}
    parsed.update({c: parse_decimal(c, s.markers) for c in s.numeric})
    return df.withColumns(parsed)


def add_binary_label(
    df: DataFrame, s: ColumnSpec = DEFAULT_SPEC, target: str = "target", bucket: str | None = "target_bucket"
) -> DataFrame:
    """0/1 target from the raw label: exactly ``+`` is 1, exactly ``-`` is 0, else NULL.

    No trimming or case folding.  ``bucket`` (optional) is a copy used to
    partition written tables.
    """
    out = df.withColumn(target, binary_target(s.label, s.positive, s.negative))
    return out.withColumn(bucket, F.col(target)) if bucket else out


def add_row_missing_count(df: DataFrame, s: ColumnSpec = DEFAULT_SPEC, out: str = "row_missing_fields") -> DataFrame:
    """Number of NULL applicant fields per row, the label excluded.

    Apply after :func:`cast_numeric_fields`, so markers and unparseable numbers
    count as missing.
    """
    return df.withColumn(out, missing_count(s.features))


def add_invalid_flag(df: DataFrame, target: str = "target", out: str = "invalid_record") -> DataFrame:
    """True where the target is NULL (missing or unknown label); no row is dropped."""
    return df.withColumn(out, F.col(target).isNull())


def add_row_ids(df: DataFrame, out: str = "row_id") -> DataFrame:
    """A unique 64-bit id per row, repeated rows included.

    Apply directly on a file scan: the id encodes the scan partition and the
    position inside it, and file splits are planned deterministically, so
    re-reading the same files gives the same ids.  Ids are not consecutive.
    """
    return df.withColumn(out, F.monotonically_increasing_id())


def add_lineage(
    df: DataFrame,
    ctx: RunContext,
    source_file: str | None = None,
) -> DataFrame:
    """Stamp rows with the file they were read from and the run that read them.

    ``source_file`` is the path of each row's file, as the CSV reader gives it or from the
    scan's hidden ``_metadata`` column, unless a fixed path is given.  ``ingest_ts`` and
    ``run_id`` are single literals for the whole run.
    """
    known = SOURCE_COLUMN if SOURCE_COLUMN in df.columns else "_metadata.file_path"
    src = F.lit(source_file) if source_file is not None else F.col(known)
    return df.withColumns(
        {
            "source_file": src,
            "ingest_ts": F.lit(ctx.ingest_ts).cast("timestamp"),
            "run_id": F.lit(ctx.run_id),
        }
    )


def application_facts(raw: DataFrame, ctx: RunContext, s: ColumnSpec = DEFAULT_SPEC) -> DataFrame:
    """Validated, annotated fact rows from a raw feed scan.

    Raw columns pass through (applicant fields parsed, extra columns kept),
    followed by ``target, row_id, row_missing_fields, invalid_record,
    source_file, ingest_ts, run_id, target_bucket``.  Row ids and the source
    file are taken at the scan.
    """
    with_ids = add_lineage(add_row_ids(raw), ctx)
    parsed = cast_numeric_fields(with_ids, s)
    labelled = add_binary_label(parsed, s, bucket=None)
    annotated = add_invalid_flag(add_row_missing_count(labelled, s))
    order = [c for c in raw.columns if c != SOURCE_COLUMN] + [
        "target",
        "row_id",
        "row_missing_fields",
        "invalid_record",
        "source_file",
        "ingest_ts",
        "run_id",
    ]
    return annotated.select(*order).withColumn("target_bucket", F.col("target"))


def quality_summary(facts: DataFrame) -> DataFrame:
    """One row: total, invalid (NULL target), mean missing fields, approved, rejected.

    A single global aggregate with partial aggregation on every task.
    """
    return facts.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("target").isNull()).alias("invalid_rows"),
        F.avg("row_missing_fields").alias("avg_missing_fields_per_row"),
        F.count_if(F.col("target") == 1).alias("approved_rows"),
        F.count_if(F.col("target") == 0).alias("rejected_rows"),
    )


def segment_profile(facts: DataFrame, segment: str = "A13") -> DataFrame:
    """Per segment and target: count, mean missing fields, mean income and debt.

    NULL segment or target form their own groups.  Sorted by both keys,
    NULLs first (the dashboard order).
    """
    return (
        facts.groupBy(segment, "target")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("row_missing_fields").alias("avg_missing_fields"),
            F.avg("A15").alias("avg_income_proxy"),
            F.avg("A3").alias("avg_debt_proxy"),
        )
        .orderBy(F.col(segment).asc_nulls_first(), F.col("target").asc_nulls_first())
    )


def class_counts(labelled: DataFrame) -> DataFrame:
    """Rows per target (NULL its own group), plus one total row with ``is_total``.

    One ``rollup`` aggregation: the class rows and the grand total come from
    the same scan, told apart by ``grouping(target)``.
    """
    counts = labelled.rollup("target").agg(
        F.count(F.lit(1)).alias("records"), F.grouping("target").alias("_total")
    )
    return counts.select("target", (F.col("_total") == 1).alias("is_total"), "records")


def class_income_mean(labelled: DataFrame, income: str = "A15") -> DataFrame:
    """Mean parsed income per target, NULL target its own group."""
    return labelled.groupBy("target").agg(F.avg(income).alias("avg_income_proxy"))


__all__ = [
    "add_binary_label",
    "add_invalid_flag",
    "add_lineage",
    "add_row_ids",
    "add_row_missing_count",
    "application_facts",
    "cast_numeric_fields",
    "class_counts",
    "class_income_mean",
    "normalize_missing_markers",
    "quality_summary",
    "segment_profile",
    "spec",
]
