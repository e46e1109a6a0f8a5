"""Feed and model monitoring: branch quality, late arrivals, calibration, resubmissions, profit curves.

All are grouped aggregates with partial aggregation, so a branch or an
application that carries a large share of the rows is combined on every task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.functions.columns import utc_month
from creditlake.spec import Payoffs

LATE_AFTER_SECONDS = 24 * 3600


def branch_quality_profile(facts: DataFrame) -> DataFrame:
    """Per branch (NULL its own group): rows, unknown labels, mean missing fields, approval rate.

    ``approval_rate`` is approved over labelled rows, NULL when none is labelled.
    """
    labelled = F.col("target").isNotNull()
    return facts.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~labelled).alias("invalid_rows"),
        F.avg("row_missing_fields").alias("avg_missing_fields"),
        (F.count_if(F.col("target") == 1) / F.nullif(F.count_if(labelled), F.lit(0))).alias("approval_rate"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def late_arrival_profile(feed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per load month: rows, rows without a submission time, late rows and delays.

    The delay is ``loaded_at - submitted_at`` in seconds; a row is late when
    the delay exceeds ``late_after_seconds`` (one day by default).
    """
    delay = F.unix_micros("loaded_at") / F.lit(1e6) - F.unix_micros("submitted_at") / F.lit(1e6)
    return (
        feed.withColumns({"load_month": utc_month("loaded_at"), "_delay": delay})
        .groupBy("load_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("submitted_at").isNull()).alias("rows_without_submission"),
            F.count_if(F.col("_delay") > late_after_seconds).alias("late_rows"),
            (F.avg("_delay") / F.lit(3600.0)).alias("avg_delay_hours"),
            (F.max("_delay") / F.lit(86400.0)).alias("max_delay_days"),
        )
    )


def calibration_table(scored: DataFrame, by: Sequence[str] = ("run_id", "model_name", "eval_set"),
                      bins: int = 10) -> DataFrame:
    """Per group and probability bin: rows, mean predicted probability, observed approval rate.

    Bins are equal-width over [0, 1] (the last bin includes 1.0); rows with a
    NULL target or probability are left out.
    """
    p = F.col("probability")
    used = scored.where(F.col("target").isNotNull() & p.isNotNull())
    b = F.least(F.greatest(F.floor(p * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (
        used.withColumn("bin", b)
        .groupBy(*by, "bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(p).alias("mean_probability"),
            F.avg(F.col("target").cast("double")).alias("observed_rate"),
        )
    )


def resubmission_changes(parsed_feed: DataFrame) -> DataFrame:
    """Per application delivered in several versions: what changed from the first to the latest.

    Versions are distinct ``loaded_at`` values.  Fields compare NULL-safely;
    rows equal in key and ``loaded_at`` are identical deliveries.
    """
    tracked = ["target", "A14", "A15"]
    packed = F.struct(*[F.col(c) for c in tracked])
    per_app = parsed_feed.groupBy(spec.KEY_COL).agg(
        F.count_distinct("loaded_at").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.min_by(packed, F.col("loaded_at")).alias("_first"),
        F.max_by(packed, F.col("loaded_at")).alias("_latest"),
    )
    changed = {
        "label_changed": ~F.col("_first.target").eqNullSafe(F.col("_latest.target")),
        "limit_changed": ~F.col("_first.A14").eqNullSafe(F.col("_latest.A14")),
        "income_changed": ~F.col("_first.A15").eqNullSafe(F.col("_latest.A15")),
    }
    return per_app.where(F.col("versions") > 1).select(
        spec.KEY_COL, "versions", "first_loaded_at", "latest_loaded_at", *[v.alias(k) for k, v in changed.items()]
    )


def threshold_profit_curve(scored: DataFrame, by: Sequence[str] = ("run_id", "model_name"),
                           thresholds: Sequence[float] | None = None, payoffs=None) -> DataFrame:
    """Expected profit and confusion counts per group at each probability threshold.

    A row is predicted approved when its probability is at least the
    threshold.  Rows are first reduced to per-probability class counts, so the
    threshold fan-out multiplies distinct scores, not rows.  Rows with a NULL
    target or probability are left out.
    """
    payoffs = payoffs or Payoffs()
    cuts = thresholds if thresholds is not None else [round(0.05 * i, 2) for i in range(1, 20)]
    p, y = F.col("probability"), F.col("target")
    per_score = (
        scored.where(y.isNotNull() & p.isNotNull())
        .groupBy(*by, "probability")
        .agg(F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    )
    at = per_score.withColumn("threshold", F.explode(F.array(*[F.lit(float(c)) for c in cuts])))
    above = F.col("probability") >= F.col("threshold")
    counts = at.groupBy(*by, "threshold").agg(
        F.sum(F.when(above, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(above, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~above, F.col("_neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(~above, F.col("_pos")).otherwise(0)).alias("fn"),
    )
    profit = (
        F.col("tp") * F.lit(payoffs.tp) + F.col("fp") * F.lit(payoffs.fp)
        + F.col("tn") * F.lit(payoffs.tn) + F.col("fn") * F.lit(payoffs.fn)
    )
    return counts.select(*by, "threshold", "tp", "fp", "tn", "fn", profit.cast("double").alias("expected_profit"))


def segment_drift(facts: DataFrame, segment: str = "A13") -> DataFrame:
    """Per segment and load month: rows, approval rate over labelled rows, mean missing fields.

    NULL segments form their own group; ``approval_rate`` is NULL when no row
    of the cell is labelled.
    """
    labelled = F.col("target").isNotNull()
    return (
        facts.withColumn("load_month", utc_month("loaded_at"))
        .groupBy(segment, "load_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_if(F.col("target") == 1) / F.nullif(F.count_if(labelled), F.lit(0))).alias("approval_rate"),
            F.avg("row_missing_fields").alias("avg_missing_fields"),
        )
    )
