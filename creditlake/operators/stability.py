"""How far the values of applicant fields have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.functions import score_bucket
from creditlake.functions.columns import utc_date
from creditlake.operators.ordering import running_total
from creditlake.sources.sinks import stored

LEAST_SHARE = 1e-4
MISSING = ""


def quantile_cuts(train: DataFrame, cols: list[str] = spec.NUMERIC_COLS, parts: int = 10) -> dict[str, list[float]]:
    """Distinct cuts between ``parts`` equal parts of each column's training values, in order.

    Cut k is the smallest value with at least k parts of the non-NULL values at or below it.
    Values are counted and ranked over many tasks; only the cuts reach the driver.
    """
    values = train.select(*cols).unpivot([], list(cols), "field", "value").where("value is not null")
    counts = stored(values.groupBy("field", "value").agg(F.count("*").alias("n")), "value_counts")
    ranked = running_total(counts, ["field"], [F.col("value")], score_bucket("value", 64), "n", "below")
    totals = counts.groupBy("field").agg(F.sum("n").alias("total"))
    reached = [F.min(F.when(F.col("below") * parts >= F.col("total") * k, F.col("value"))) for k in range(1, parts)]
    cuts = ranked.join(F.broadcast(totals), "field").groupBy("field").agg(F.array_distinct(F.array(*reached)).alias("cuts"))
    return {c: [] for c in cols} | {r.field: r.cuts for r in cuts.collect()}


def binned_fields(rows: DataFrame, cuts: dict[str, list[float]], keep: list[str]) -> DataFrame:
    """(kept columns, field, bin) for every applicant field of every row.

    A number's bin counts the cuts below it, a text is its own bin, and a missing value has one too.
    """

    def named(field: str) -> Column:
        value = F.col(field)
        if field in cuts:
            value = sum(((value > cut).cast("int") for cut in cuts[field]), F.when(value.isNotNull(), 0)).cast("string")
        return F.coalesce(F.concat(F.lit("="), value), F.lit(MISSING)).alias(field)

    return rows.select(*keep, *map(named, spec.FEATURE_FIELDS)).unpivot(keep, spec.FEATURE_FIELDS, "field", "bin")


def field_stability(versions: DataFrame, train: DataFrame) -> DataFrame:
    """Population stability index of every applicant field in every load month (UTC).

    It sums ``(m - t) * ln(m / t)`` over bins, with m and t the bin's shares of the month's
    ``versions`` and of the training rows, both at least 0.0001.  Bins that a month lacks are
    not paired with it: their part is the whole training table's less that of the month's own bins.
    """
    cuts = quantile_cuts(train)
    n_train = train.count()

    def part(m: Column, t: Column) -> Column:
        return (m - t) * F.ln(m / t)

    least = F.lit(LEAST_SHARE)
    trained = binned_fields(train, cuts, []).groupBy("field", "bin").agg(
        F.greatest(F.count("*") / F.lit(max(n_train, 1)), least).alias("t")
    )
    trained = stored(trained.withColumn("absent", part(least, F.col("t"))), "training_bins")
    all_absent = trained.groupBy("field").agg(F.sum("absent").alias("all_absent"))

    months = versions.withColumn("load_month", F.trunc(utc_date(spec.VERSION_COL), "month"))
    counts = stored(
        binned_fields(months, cuts, ["load_month"]).groupBy("load_month", "field", "bin").agg(F.count("*").alias("n")),
        "month_bins",
    )
    totals = counts.groupBy("load_month", "field").agg(F.sum("n").alias("records"))
    m, t = F.greatest(F.col("n") / F.col("records"), least), F.coalesce("t", least)
    moved = counts.join(totals, ["load_month", "field"]).join(trained, ["field", "bin"], "left").groupBy(
        "load_month", "field", "records"
    ).agg(
        F.sum(F.when(F.col("bin") == MISSING, F.col("n")).otherwise(0)).alias("missing"),
        F.sum(part(m, t) - F.coalesce("absent", F.lit(0.0))).alias("own"),
    )
    # Without any difference the two sums may cancel to just below zero.
    psi = F.greatest(F.col("own") + F.coalesce("all_absent", F.lit(0.0)), F.lit(0.0))
    return moved.join(F.broadcast(all_absent), "field", "left").select(  # one row per field
        "load_month", "field", "records", (F.col("missing") / F.col("records")).alias("missing_share"), psi.alias("psi")
    )
