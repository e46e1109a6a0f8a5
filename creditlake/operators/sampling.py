"""Repeatable splits, stratified folds, row replication and strata unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.functions import key_hash
from creditlake.operators.ordering import running_total


def split_of(key, salt: str = spec.SPLIT_SALT, train: float = spec.TRAIN_SHARE, validation: float = spec.VALIDATION_SHARE):
    """``train`` / ``validation`` / ``test`` from a salted hash of the key.

    ``H mod 10000`` below ``train * 10000`` is train, below
    ``(train + validation) * 10000`` validation, else test.  The split depends
    only on the key, so every version of an application gets the same split
    under any partitioning.  The hash is uniform and independent of the label,
    so each class is split in the same proportions.
    """
    h = key_hash(salt, key) % 10000
    train_cut = round(train * 10000)
    val_cut = round((train + validation) * 10000)
    return F.when(h < train_cut, F.lit("train")).when(h < val_cut, F.lit("validation")).otherwise(F.lit("test"))


def add_split(df: DataFrame, key: str = spec.KEY_COL, out: str = "split", **kw) -> DataFrame:
    """Add the split column (a pure projection: no shuffle)."""
    return df.withColumn(out, split_of(F.col(key), **kw))


def split_frames(df: DataFrame, split_col: str = "split") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train, validation and test frames of a split column (filters, pushed down)."""
    return tuple(df.filter(F.col(split_col) == s) for s in ("train", "validation", "test"))


def stratified_folds(
    train: DataFrame,
    key: str = spec.KEY_COL,
    label: str = "target",
    k: int = spec.NUM_FOLDS,
    salt: str = spec.FOLD_SALT,
    out: str = "cv_fold",
    bucket_bits: int = 12,
) -> DataFrame:
    """Fold number per training row: 1-based row number within its class, mod ``k``.

    Rows of a class are ordered by ``(H(salt, key), key)``.  Consecutive row
    numbers cycle through the folds, so per-class fold sizes differ by at most
    one.  Numbering runs as a bucketed running count (2^bucket_bits buckets on
    the hash's high bits), not as one window per class.
    """
    hashed = train.withColumn("_fold_h", key_hash(salt, key))
    numbered = running_total(
        hashed,
        partition_by=[label],
        order_by=[F.col("_fold_h"), F.col(key)],
        bucket=F.shiftright(F.col("_fold_h"), 32 - bucket_bits),
        value=F.lit(1),
        out="_fold_rn",
    )
    return numbered.withColumn(out, (F.col("_fold_rn") % k).cast("int")).drop("_fold_h", "_fold_rn")


def replicate_rows(df: DataFrame, n: int, out: str = "k") -> DataFrame:
    """``n`` numbered copies of every row, ``k`` running 0 .. n - 1.

    A generator (``explode`` of a sequence) inside the scan's stage: no join
    and no shuffle, and downstream partial aggregation consumes the copies as
    they are produced.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.withColumn(out, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))))


def union_strata(parts: Sequence[DataFrame]) -> DataFrame:
    """Recombine parts of one population (per class, per model, per level) by column name.

    Duplicates are kept (a bag union); columns are matched by name, not position.
    """
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
