"""Running totals in a global order without a single-task window.

A window ``partitionBy(g).orderBy(o)`` sends every row of group ``g`` to one
task.  With a binary label or one huge model group that is one or two tasks
for the whole table.  ``running_total`` splits each group into ordered buckets
instead:

1. total the value per (group, bucket) - a small table, at most one row per
   non-empty bucket;
2. prefix-sum those totals per group to get each bucket's offset;
3. add the offset to a running sum inside (group, bucket) windows.

Step 3 runs one task per (group, bucket), so the work spreads over as many
tasks as there are buckets.  The bucket expression must never decrease along
the order, which makes the result equal to the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    value: Column | str,
    out: str,
) -> DataFrame:
    """Inclusive running sum of ``value`` per ``partition_by`` in ``order_by`` order.

    ``bucket`` must be non-decreasing along ``order_by`` within a group; rows
    that tie on ``order_by`` should be unique (as after a group-by) for the
    running sum to be well defined.  Partition columns must not be NULL.
    """
    parts = list(partition_by)
    value = F.col(value) if isinstance(value, str) else value
    b = df.withColumns({"_rt_bucket": bucket, "_rt_value": value})
    totals = b.groupBy(*parts, "_rt_bucket").agg(F.sum("_rt_value").alias("_rt_bucket_total"))
    before = Window.partitionBy(*parts).orderBy("_rt_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, "_rt_bucket", F.coalesce(F.sum("_rt_bucket_total").over(before), F.lit(0)).alias("_rt_offset")
    )
    inside = (
        Window.partitionBy(*parts, "_rt_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        b.join(offsets, on=[*parts, "_rt_bucket"], how="inner")
        .withColumn(out, F.col("_rt_offset") + F.sum("_rt_value").over(inside))
        .drop("_rt_bucket", "_rt_value", "_rt_offset")
    )


def ranked_pair_sum(
    per_score: DataFrame,
    partition_by: Sequence[str],
    score: str,
    pos: str,
    neg: str,
    bucket: Column | str,
) -> DataFrame:
    """Per group, ``S = sum over scores of pos * (2 * neg_at_or_below - neg)``.

    ``per_score`` has one row per (group, score) with positive and negative
    weights; ``S / (2 * P * N)`` is the ROC AUC with ties counting one half.

    The sum splits over order-preserving buckets of the score.  Pairs inside
    a bucket come from a running sum in a (group, bucket) window; pairs in
    different buckets from the small per-bucket table (bucket positives times
    the negatives of all lower buckets).  It is one linear chain - window,
    per-bucket aggregate, prefix window over buckets, per-group aggregate - so
    the input is read once and no task holds a whole group.  Pass ``bucket``
    as a column name when ``per_score`` is already partitioned by
    (group, bucket): the first window then needs no shuffle.  Returns the
    group columns with ``_P``, ``_N`` and ``_S`` (decimal sums, exact at any
    size).
    """
    parts = list(partition_by)
    dec = "decimal(38,0)"
    b = per_score.withColumnRenamed(bucket, "_bucket") if isinstance(bucket, str) else per_score.withColumn(
        "_bucket", bucket
    )
    ordered = (
        Window.partitionBy(*parts, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = F.col(pos).cast(dec) * (F.lit(2).cast(dec) * F.col("_cn").cast(dec) - F.col(neg).cast(dec))
    per_bucket = (
        b.withColumn("_cn", F.sum(neg).over(ordered))
        .groupBy(*parts, "_bucket")
        .agg(F.sum(pos).alias("_bp"), F.sum(neg).alias("_bn"), F.sum(inside).alias("_inside"))
    )
    return bucketed_pair_sum(per_bucket, parts)


def bucketed_pair_sum(per_bucket: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The end of :func:`ranked_pair_sum`, from sums per (group, ``_bucket``).

    ``_bp`` and ``_bn`` are a bucket's positive and negative weights, and ``_inside`` is the
    pair sum of its own scores.
    """
    parts = list(partition_by)
    dec = "decimal(38,0)"
    lower = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    across = F.lit(2).cast(dec) * F.col("_bp").cast(dec) * F.col("_below").cast(dec)
    return (
        per_bucket.withColumn("_below", F.coalesce(F.sum("_bn").over(lower), F.lit(0)))
        .groupBy(*parts)
        .agg(
            F.sum("_bp").alias("_P"),
            F.sum("_bn").alias("_N"),
            F.sum(F.col("_inside") + across).alias("_S"),
        )
    )
