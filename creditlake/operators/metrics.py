"""Evaluation metrics over scored rows, grouped by any key columns.

Every metric takes ``by`` (for example run, model and evaluation set), so one
implementation serves models, splits and bootstrap replicates.  All metrics
are aggregates with partial aggregation; the AUCs rank scores with the
bucketed running total of :mod:`creditlake.operators.ordering`, never with one
window per group.

Rows count as given (repeated rows included).  Rows with a NULL target are
left out of every metric, but their group still appears in the output, with
zero counts and NULL rates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake import spec
from creditlake.functions import score_bucket
from creditlake.functions.columns import POISSON_CUTOFFS
from creditlake.functions.digests import md5_heads
from creditlake.operators.ordering import bucketed_pair_sum, ranked_pair_sum, running_total
from creditlake.spec import Payoffs

GROUP = ["run_id", "model_name", "eval_set"]


def threshold_predictions(scored: DataFrame, probability: str = "probability", threshold: float = 0.5,
                          out: str = "predicted_class") -> DataFrame:
    """Class 1 when ``probability >= threshold`` (inclusive), 0 below, NULL when NULL."""
    p = F.col(probability)
    return scored.withColumn(out, F.when(p >= F.lit(threshold), 1).when(p < F.lit(threshold), 0).cast("int"))


def class_presence(scored: DataFrame, by: Sequence[str] = GROUP, label: str = "target") -> DataFrame:
    """True when a group's non-NULL targets include both 0 and 1."""
    return scored.groupBy(*by).agg(
        ((F.count_if(F.col(label) == 1) > 0) & (F.count_if(F.col(label) == 0) > 0)).alias("has_both_classes")
    )


def accuracy(scored: DataFrame, by: Sequence[str] = GROUP, label: str = "target",
             prediction: str = "prediction") -> DataFrame:
    """Share of rows with a target whose prediction equals it; a NULL prediction is wrong."""
    used = F.col(label).isNotNull()
    hit = used & F.col(prediction).eqNullSafe(F.col(label).cast("double"))
    return scored.groupBy(*by).agg(
        F.count_if(used).alias("rows"),
        (F.count_if(hit) / F.nullif(F.count_if(used), F.lit(0))).cast("double").alias("accuracy"),
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = GROUP, label: str = "target",
                     prediction: str = "prediction") -> DataFrame:
    """TP, FP, TN, FN with 1 (approval) positive, over rows with target and prediction."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def _rate(num, den):
    """num / den as double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double")), F.lit(0.0))


def add_precision_recall_f1(confusion: DataFrame) -> DataFrame:
    """Precision, recall and F1 of class 1; each 0.0 on a zero denominator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return confusion.withColumns(
        {
            "precision": _rate(tp, tp + fp),
            "recall": _rate(tp, tp + fn),
            "f1": _rate(2 * tp, 2 * tp + fp + fn),
        }
    )


def add_expected_profit(confusion: DataFrame, payoffs: Payoffs = Payoffs()) -> DataFrame:
    """Total value of the outcomes: ``tp*TP + fp*FP + tn*TN + fn*FN`` (not a mean)."""
    return confusion.withColumn(
        "expected_profit",
        (
            F.col("tp") * F.lit(payoffs.tp)
            + F.col("fp") * F.lit(payoffs.fp)
            + F.col("tn") * F.lit(payoffs.tn)
            + F.col("fn") * F.lit(payoffs.fn)
        ).cast("double"),
    )


KPI_ORDER = ["expected_profit", "precision", "recall", "f1", "tp", "fp", "tn", "fn"]


def kpi_table(scored: DataFrame, by: Sequence[str] = GROUP, payoffs: Payoffs = Payoffs(),
              label: str = "target", prediction: str = "prediction") -> DataFrame:
    """Eight ``(metric, value)`` rows per group: profit, precision, recall, F1 and the counts."""
    wide = add_expected_profit(add_precision_recall_f1(confusion_matrix(scored, by, label, prediction)), payoffs)
    wide = wide.select(*by, *[F.col(m).cast("double").alias(m) for m in KPI_ORDER])
    return wide.unpivot(list(by), KPI_ORDER, "metric", "value")


def _wide_int():
    return "decimal(38,0)"


def exact_auc(scored: DataFrame, by: Sequence[str] = GROUP, label: str = "target",
              probability: str = "probability") -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked right, ties half.

    Scores are first reduced to per-score positive and negative counts
    ``(p, n)``.  With ``cn`` the running count of negatives up to and including
    a score, ``AUC = sum(p * (2 cn - n)) / (2 P N)``.  Integer sums are kept
    in ``decimal(38,0)``, so the result does not depend on order and cannot
    overflow.  NULL when either class is absent.
    """
    y, s = F.col(label), F.col(probability)
    used = y.isNotNull() & s.isNotNull()
    # Every group keeps at least one per-score row (unusable rows count as zero
    # weights), so the groups come out of the same single scan.
    per_score = scored.groupBy(*by, probability).agg(
        F.count_if(used & (y == 1)).alias("_p"), F.count_if(used & (y == 0)).alias("_n")
    )
    sums = ranked_pair_sum(per_score, by, probability, "_p", "_n", score_bucket(s, 256))
    return sums.select(
        *by,
        F.col("_P").cast("bigint").alias("positives"),
        F.col("_N").cast("bigint").alias("negatives"),
        F.when(
            (F.col("_P") > 0) & (F.col("_N") > 0),
            F.col("_S").cast("double") / (F.lit(2.0) * F.col("_P").cast("double") * F.col("_N").cast("double")),
        ).alias("auc"),
    )


#: Steps of a binary search over the bin edges; their sum is the number of edges.
EDGE_STEPS = [512, 256, 128, 64, 32, 16, 8, 4, 2, 1]


def binned_auc(scored: DataFrame, by: Sequence[str] = GROUP, label: str = "target",
               probability: str = "probability") -> DataFrame:
    """Approximate ROC AUC from a histogram of about a thousand bins per group.

    Bin edges are approximate quantiles of the group's own scores, so a bin holds about a
    thousandth of the rows between two edges however the scores are spread; scores sharing a
    bin count as tied, which moves the AUC by about 0.001 at most.  The ranking window
    runs over bins, so it is bounded whatever the data size.  NULL when either class is absent.
    """
    y, s = F.col(label), F.col(probability)
    used = y.isNotNull() & s.isNotNull()
    count = sum(EDGE_STEPS)
    shares = [(i + 1) / (count + 1) for i in range(count)]
    edges = scored.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by]).agg(
        F.percentile_approx(F.when(used, s), shares, 10_000).alias("_edges")
    )
    same_group = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by])
    # The number of edges below the score.
    b = F.aggregate(
        F.array(*map(F.lit, EDGE_STEPS)),
        F.lit(0),
        lambda at, step: F.when(F.get("_edges", at + step - 1) < s, at + step).otherwise(at),
    )
    hist = (
        scored.join(edges, same_group)
        .withColumn("_bin", b)
        .groupBy(*by, "_bin")
        .agg(F.count_if(used & (y == 1)).alias("_p"), F.count_if(used & (y == 0)).alias("_n"))
    )
    w = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dec = _wide_int()
    sums = (
        hist.withColumn("_cn", F.sum("_n").over(w))
        .groupBy(*by)
        .agg(
            F.sum("_p").alias("_P"),
            F.sum("_n").alias("_N"),
            F.sum(F.col("_p").cast(dec) * (2 * F.col("_cn").cast(dec) - F.col("_n").cast(dec))).alias("_s2"),
        )
    )
    return sums.select(
        *by,
        F.when(
            (F.col("_P") > 0) & (F.col("_N") > 0),
            F.col("_s2").cast("double") / (F.lit(2.0) * F.col("_P") * F.col("_N")),
        ).alias("auc"),
    )


def _fanout_partitions(df: DataFrame) -> int:
    """Tasks for a step that does much work on few bytes: at least the cluster's cores and the shuffle width."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


#: Rows whose bootstrap weights are held at a time, a column for each replicate.
ROWS_PER_RANGE = 1024


def bootstrap_weights(keys: Sequence[str | None], replicates: int, salt: str) -> np.ndarray:
    """Poisson(1) weight of every key (columns) in every replicate (rows).

    The weights are those of ``poisson_weight(key_hash("salt:replicate", key))``.
    """
    hashes = md5_heads([f"{salt}:{r}:".encode() for r in range(replicates)], [(key or "").encode() for key in keys])
    weights = np.zeros(hashes.shape, "i8")
    for cut in POISSON_CUTOFFS:
        weights += hashes >= np.uint32(cut)
    weights[:, [key is None for key in keys]] = len(POISSON_CUTOFFS)
    return weights


def bootstrap_auc_interval(
    scored: DataFrame,
    by: Sequence[str] = ("run_id", "model_name"),
    key: str = spec.KEY_COL,
    label: str = "target",
    probability: str = "probability",
    replicates: int = 400,
    salt: str = spec.BOOTSTRAP_SALT,
    quantiles: Sequence[float] = (0.025, 0.5, 0.975),
) -> DataFrame:
    """Percentile interval of AUC over Poisson(1) bootstrap replicates.

    Replicate ``r`` weights each row by a Poisson(1) draw taken from the hash
    of ``salt:r:key``, so replicates are repeatable under any partitioning.
    Identical rows are first collapsed into one row with a multiplicity.  Each
    group is cut into ranges of scores of about ``ROWS_PER_RANGE`` rows.  The rows
    of a range meet in one task, which weights them for all replicates and returns
    the sums of each, so neither disk nor network carries a row once per replicate.
    A score that more rows share is a range of its own and is dealt over several tasks.
    The replicate AUC is the weighted pair share (ties half); replicates missing a
    class are dropped.  ``low, median, high`` interpolate linearly between
    ranks; NULL when no replicate is kept.
    """
    by = list(by)
    y, s = F.col(label), F.col(probability)
    groups = scored.select(*by).distinct()
    rows = (
        scored.where(y.isin(0, 1) & s.isNotNull())
        .groupBy(*by, key, label, probability)
        .agg(F.count(F.lit(1)).alias("_mult"))
    )
    shared = rows.groupBy(*by, probability).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = running_total(shared, by, [s], score_bucket(s, 256), "_rows", "_upto")
    alone = F.col("_rows") > ROWS_PER_RANGE
    parts = F.ceil(F.col("_rows") / F.lit(ROWS_PER_RANGE))
    spread = rows.join(ranked, [*by, probability]).select(
        *by,
        # A score of its own range begins behind the others of its thousand rows.
        (F.floor((F.col("_upto") - F.col("_rows")) / F.lit(ROWS_PER_RANGE)) * 2 + alone.cast("int")).alias("_bucket"),
        F.when(alone, F.pmod(F.xxhash64(key), parts)).otherwise(0).alias("_part"),
        F.col(key).cast("string").alias("_key"),
        (y == 1).alias("_positive"),
        "_mult",
        "_upto",
    )
    place = [*by, "_bucket", "_part"]

    def replicate_sums(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_upto")
        upto, positive, mult = (rows[c].to_numpy() for c in ("_upto", "_positive", "_mult"))
        weights = bootstrap_weights(rows["_key"].to_pylist(), replicates, salt) * mult
        scores = np.flatnonzero(np.diff(upto, prepend=-1))
        pos, neg = (np.add.reduceat(weights * of, scores, axis=1) for of in (positive, ~positive))
        inside = (pos * (2 * np.cumsum(neg, axis=1) - neg)).sum(axis=1)
        same = pa.array(np.zeros(replicates, "i4"))
        sums = {"_rep": np.arange(replicates, dtype="i4"), "_bp": pos.sum(axis=1), "_bn": neg.sum(axis=1), "_inside": inside}
        return pa.table({c: rows[c].combine_chunks().take(same) for c in place} | sums)

    schema = T.StructType(
        [spread.schema[c] for c in place]
        + [T.StructField("_rep", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in ("_bp", "_bn", "_inside")]
    )
    sums = spread.repartition(_fanout_partitions(scored), *place).groupBy(*place).applyInArrow(replicate_sums, schema)
    rep_by = [*by, "_rep"]
    dec = _wide_int()
    # All pairs of a range with one score are ties, also those whose rows were in different tasks.
    ties = F.sum("_bp").cast(dec) * F.sum("_bn").cast(dec)
    per_bucket = sums.groupBy(*rep_by, "_bucket").agg(
        F.sum("_bp").alias("_bp"),
        F.sum("_bn").alias("_bn"),
        F.when(F.col("_bucket") % 2 == 1, ties).otherwise(F.sum(F.col("_inside").cast(dec))).alias("_inside"),
    )
    per_rep = bucketed_pair_sum(per_bucket, rep_by)
    kept = per_rep.where((F.col("_P") > 0) & (F.col("_N") > 0)).withColumn(
        "_auc", F.col("_S").cast("double") / (F.lit(2.0) * F.col("_P").cast("double") * F.col("_N").cast("double"))
    )
    summary = kept.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("replicates"),
        F.percentile(F.col("_auc"), list(quantiles)).alias("_q"),
    )
    return groups.join(summary, on=by, how="left").select(
        *by,
        F.coalesce(F.col("replicates"), F.lit(0)).alias("replicates"),
        F.col("_q")[0].alias("low"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("high"),
    )
