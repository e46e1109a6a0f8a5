"""Feature preparation learned on training rows and applied to every model row.

Statistics (means, medians, modes, level indexes) are fitted with distributed
aggregates over the training rows only; the fitted values are a handful of
numbers or level lists per column, which is all that reaches the Spark driver.
Applying them is a projection, so validation and test rows never influence a
statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake import spec
from creditlake.functions import score_bucket
from creditlake.operators.ordering import running_total

MISSING_LEVEL = "missing"
BROADCAST_LEVELS = 100_000


def model_input(rows: DataFrame) -> DataFrame:
    """Model rows with every numeric input as double (flags included)."""
    return rows.withColumns({c: F.col(c).cast("double") for c in spec.MODEL_NUMERIC_COLS})


def training_only(rows: DataFrame) -> DataFrame:
    """Training rows: split ``train`` with a known target."""
    return rows.where((F.col("split") == "train") & F.col("target").isNotNull())


def _melt(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """(column_name, value) pairs of the non-NULL cells of ``cols``."""
    return (
        df.select([F.col(c).cast(value_type).alias(c) for c in cols])
        .unpivot([], list(cols), "column_name", "value")
        .where(F.col("value").isNotNull())
    )


# ---------------------------------------------------------------- numeric fills

def fit_means(train: DataFrame, cols: Sequence[str] = spec.MODEL_NUMERIC_COLS) -> dict[str, float | None]:
    """Mean of each column over training rows, ignoring NULL (None when all NULL)."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fill_empty_columns(train: DataFrame, cols: Sequence[str] = spec.MODEL_NUMERIC_COLS) -> DataFrame:
    """Training rows with 0 in every column that has no training value at all.

    Such a column has no mean to impute, so models read it as 0 everywhere.
    """
    counts = train.agg(*[F.count(c).alias(c) for c in cols]).first()
    empty = [c for c in cols if not counts[c]]
    return train.fillna(0.0, subset=empty) if empty else train


def fill_values(df: DataFrame, fills: dict, suffix: str = "") -> DataFrame:
    """Each column's value, or its fill value when NULL; a None fill leaves NULL."""
    out = {}
    for c, v in fills.items():
        col = F.col(c)
        out[f"{c}{suffix}"] = col if v is None else F.coalesce(col, F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(out)


def fit_exact_medians(train: DataFrame, cols: Sequence[str] = spec.NUMERIC_COLS) -> dict[str, float | None]:
    """Exact median of each column's non-NULL training values.

    The mean of the two middle values when the count is even.  Values are
    counted per distinct value, ranked with a bucketed running total, and the
    one or two middle values are picked by rank, so no task ever holds a whole
    column.  The distinct-value counts are cached while they are ranked (two
    passes) and released before returning.
    """
    counts = _melt(train, cols, "double").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    ranked = running_total(counts, ["column_name"], [F.col("value")], score_bucket("value", 64), "_n", "_cum")
    totals = counts.groupBy("column_name").agg(F.sum("_n").alias("_total"))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    picked = (
        ranked.join(F.broadcast(totals), "column_name")  # one row per column
        .where(
            ((F.col("_cum") - F.col("_n") < lo) & (lo <= F.col("_cum")))
            | ((F.col("_cum") - F.col("_n") < hi) & (hi <= F.col("_cum")))
        )
        .groupBy("column_name")
        .agg(F.avg("value").alias("median"))
    )
    found = {r.column_name: r.median for r in picked.collect()}
    counts.unpersist()
    return {c: found.get(c) for c in cols}


def fit_approx_medians(train: DataFrame, cols: Sequence[str] = spec.NUMERIC_COLS,
                       accuracy: int = 10000) -> dict[str, float | None]:
    """Approximate median per column, one pass with mergeable quantile sketches.

    ``percentile_approx`` returns an actual training value whose rank is
    within ``1 / accuracy`` of the middle, and memory per task is bounded by
    the sketch size, so it suits training sets of any size.
    """
    row = train.agg(*[F.percentile_approx(F.col(c), 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


# ------------------------------------------------------------ categorical fills

def fit_modes(train: DataFrame, cols: Sequence[str] = spec.CATEGORICAL_COLS,
              missing: str = MISSING_LEVEL) -> dict[str, str]:
    """Most frequent non-NULL training value per column, smallest text on ties.

    ``missing`` when a column has no training value.  Level counts are a
    grouped aggregate; the pick per column is a ``min_by`` over
    (-count, value).
    """
    counts = _melt(train, cols, "string").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    picked = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("_n"), F.col("value"))).alias("mode")
    )
    found = {r.column_name: r.mode for r in picked.collect()}
    return {c: found.get(c, missing) for c in cols}


def training_levels(train_filled: DataFrame, cols: Sequence[str] = spec.CATEGORICAL_COLS) -> DataFrame:
    """Distinct (column_name, level) pairs of filled training rows."""
    return _melt(train_filled, cols, "string").select("column_name", F.col("value").alias("level")).distinct()


def aligned_dummies(filled: DataFrame, levels: DataFrame, key: str = spec.KEY_COL,
                    cols: Sequence[str] = spec.CATEGORICAL_COLS) -> DataFrame:
    """Per row and column, the training level that is hot, or NULL (all dummies 0).

    A long form of one 0/1 dummy per training level: the dummy of
    ``hot_level`` is 1 and every other is 0.  Levels are a small table of
    distinct training values joined on (column, level).  A few levels hold most rows, so
    levels are broadcast while there are at most ``BROADCAST_LEVELS``.
    """
    if levels.count() <= BROADCAST_LEVELS:
        levels = F.broadcast(levels)
    long = filled.select(key, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [key], list(cols), "column_name", "value"
    )
    return long.join(
        levels.withColumnRenamed("level", "value").withColumn("hot_level", F.col("value")),
        on=["column_name", "value"],
        how="left",
    ).select(key, "column_name", "hot_level")


# --------------------------------------------------------- MLlib feature stages

def index_stage(cols: Sequence[str] = spec.CATEGORICAL_COLS, handle_invalid: str = "keep") -> StringIndexer:
    """Levels by descending training count, ties alphabetical; NULL and unseen get index n."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[f"{c}_idx" for c in cols],
        handleInvalid=handle_invalid,
        stringOrderType="frequencyDesc",
    )


def encode_stage(cols: Sequence[str] = spec.CATEGORICAL_COLS, unknown_slot: bool = True) -> OneHotEncoder:
    """Sparse indicators of the indexes.

    With ``unknown_slot`` a block is n + 1 wide, its last slot meaning NULL or
    unseen; without it a block has one slot per training level and NULL or
    unseen gives all zeros.
    """
    return OneHotEncoder(
        inputCols=[f"{c}_idx" for c in cols],
        outputCols=[f"{c}_oh" for c in cols],
        handleInvalid="keep" if unknown_slot else "error",
        dropLast=True,
    )


def preprocess_stages(numeric: Sequence[str] = spec.MODEL_NUMERIC_COLS,
                      categorical: Sequence[str] = spec.CATEGORICAL_COLS) -> list:
    """Mean imputation, level indexing, one-hot encoding and assembly, as MLlib stages.

    Used inside cross-validation so that every fold refits its own statistics.
    The feature vector is the imputed numerics, then one block per
    categorical column; nothing is scaled.
    """
    imputed = [f"{c}_imp" for c in numeric]
    return [
        Imputer(inputCols=list(numeric), outputCols=imputed, strategy="mean"),
        index_stage(categorical),
        encode_stage(categorical),
        VectorAssembler(inputCols=imputed + [f"{c}_oh" for c in categorical], outputCol="features"),
    ]


def preprocess_pipeline() -> Pipeline:
    return Pipeline(stages=preprocess_stages())


# ---------------------------------------------------- statistics of every fold

def fold_statistics(train: DataFrame, folds: int = spec.NUM_FOLDS, fold_col: str = "cv_fold",
                    numeric: Sequence[str] = spec.MODEL_NUMERIC_COLS,
                    categorical: Sequence[str] = spec.CATEGORICAL_COLS) -> DataFrame:
    """Preprocessing statistics of each fold's fitting rows, in one distributed pass.

    Fold ``f`` fits on training rows outside fold ``f``; fold -1 fits on all
    of them.  Each training row is tagged with the fits it belongs to (its
    own -1 and the folds it is not in), so every fit is computed by the same
    aggregates, side by side.  Numeric rows hold the mean (level NULL);
    categorical rows hold each level's index (descending count, ties
    alphabetical).
    """
    fits = F.filter(F.sequence(F.lit(-1), F.lit(folds - 1)), lambda f: f != F.col(fold_col))
    tagged = train.withColumn("fold", F.explode(fits))
    means = (
        tagged.select("fold", *[F.col(c).cast("double").alias(c) for c in numeric])
        .unpivot(["fold"], list(numeric), "column_name", "value")
        .groupBy("fold", "column_name")
        .agg(F.avg("value").alias("value"))
        .select("fold", "column_name", F.lit(None).cast("string").alias("level"), "value")
    )
    counts = (
        tagged.select("fold", *[F.col(c).cast("string").alias(c) for c in categorical])
        .unpivot(["fold"], list(categorical), "column_name", "level")
        .where(F.col("level").isNotNull())
        .groupBy("fold", "column_name", "level")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    order = Window.partitionBy("fold", "column_name").orderBy(F.col("_n").desc(), F.col("level"))
    indexes = counts.select(
        "fold", "column_name", "level", (F.row_number().over(order) - 1).cast("double").alias("value")
    )
    return means.unionByName(indexes).withColumn("fold", F.col("fold").cast("int"))
