"""Derived credit features and the current version of each application."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.spec import DEFAULT_SPEC, ColumnSpec


def debt_income_ratio(debt="A3", balance="A2", offset: float = spec.RATIO_OFFSET):
    """``debt / (balance + offset)``; NULL on a NULL input or a zero divisor."""
    return F.try_divide(F.col(debt), F.col(balance) + F.lit(offset))


def income_stability(income="A15"):
    """``ln(1 + income)`` with NULL income read as 0; NULL when ``1 + income <= 0``."""
    return F.log1p(F.coalesce(F.col(income), F.lit(0.0)))


def credit_history_flag(history="A9", value: str = spec.CREDIT_HISTORY_VALUE):
    """1 when the field is exactly ``value`` (case and spaces matter), else 0; never NULL."""
    return F.col(history).eqNullSafe(F.lit(value)).cast("int")


def high_credit_limit_flag(limit="A14", threshold: float = spec.HIGH_CREDIT_LIMIT):
    """1 when the limit is at least ``threshold``, NULL read as 0; never NULL."""
    return (F.coalesce(F.col(limit), F.lit(0.0)) >= F.lit(threshold)).cast("int")


def add_derived_features(df: DataFrame, lineage_step: str | None = "distributed_processing") -> DataFrame:
    """Add the four derived features (and a lineage step tag) in one projection."""
    cols = {
        "debt_income_ratio_proxy": debt_income_ratio(),
        "income_stability_proxy": income_stability(),
        "has_credit_history_flag": credit_history_flag(),
        "high_credit_limit_flag": high_credit_limit_flag(),
    }
    if lineage_step is not None:
        cols["lineage_step"] = F.lit(lineage_step)
    return df.withColumns(cols)


def latest_versions(df: DataFrame, key: str = spec.KEY_COL, version: str = spec.VERSION_COL) -> DataFrame:
    """One row per key: the row with the greatest version column.

    Rows equal in (key, version) are identical deliveries, so any of them is
    the answer.  Implemented as a grouped ``max_by`` over a struct of the
    other columns: each task combines its own rows first (partial
    aggregation), so a key delivered millions of times is reduced before the
    shuffle instead of landing whole in one task, as a window would.
    """
    others = [c for c in df.columns if c not in (key, version)]
    packed = F.struct(*[F.col(c) for c in others]) if others else F.lit(None)
    latest = df.groupBy(key).agg(
        F.max(version).alias(version),
        F.max_by(packed, F.col(version)).alias("_latest"),
    )
    return latest.select(*[F.col(key), F.col(version)] + [F.col(f"_latest.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def distinct_versions(raw: DataFrame, s: ColumnSpec = DEFAULT_SPEC) -> DataFrame:
    """Every version of every application once, with its applicant fields as delivered."""
    return raw.select(s.key, s.version, *s.applicant_fields).dropDuplicates([s.key, s.version])


def version_spans(raw: DataFrame, s: ColumnSpec = DEFAULT_SPEC) -> DataFrame:
    """Every version of every application once, with the time span in which it was the latest.

    It ends with ``next_version``, NULL for the latest of all; ``is_first`` marks an application's
    first version.  So the state at any time is a filter, and versions are brought together once.
    """
    ordered = Window.partitionBy(s.key).orderBy(s.version)
    spans = raw.select(s.key, s.version, *s.applicant_fields).where(F.col(s.version).isNotNull()).withColumns(
        {"next_version": F.lead(s.version).over(ordered), "is_first": F.first(s.version).over(ordered) == F.col(s.version)}
    )
    # Of copies of a version, only the last is followed by another version.
    return spans.where(~F.col("next_version").eqNullSafe(F.col(s.version)))


def current_feature_rows(raw: DataFrame, s: ColumnSpec = DEFAULT_SPEC) -> DataFrame:
    """Current version of each application, parsed, labelled, split and featurised.

    Only the columns a model or report needs are carried through the
    de-duplication shuffle: identifiers, applicant fields and the version.
    """
    from creditlake.operators.ingest import add_binary_label, cast_numeric_fields
    from creditlake.operators.sampling import add_split

    keep = [s.key, s.version] + s.applicant_fields
    current = latest_versions(raw.select(*keep), s.key, s.version)
    parsed = add_binary_label(cast_numeric_fields(current, s), s, bucket=None)
    return add_derived_features(add_split(parsed, s.key), lineage_step=None)
