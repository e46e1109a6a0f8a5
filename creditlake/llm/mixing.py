"""Mix documents of several sources to target weights.

A golden-ratio sequence gives every slot of the mix a point between 0 and 1.  Laid over the
sources' cumulative weights, the points spread each source evenly over the mix.  The slots
of a source are numbered and take consecutive blocks, equal in words, of its shuffled
documents; a source too small for its target is read up to ``max_repeats`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.storage import stored

GOLDEN = 0.6180339887498949
SLOT_RUN = 1 << 14  # slots numbered by one window
CELLS = 1 << 10  # parts of the cumulative weights, at least
BUCKETS = 1 << 10  # shuffled runs of documents of each source


def word_count(text: Column) -> Column:
    """Words between ASCII white space; NULL text has none."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     "), " ")
    return F.size(F.array_remove(words, "")).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Per ``source``: source_size, target and its share of the mix, from documents (source, size).

    Sources take ``weights`` in turn, in code-point order with NULL last.  Targets share the
    total size by weight, and none exceeds ``max_repeats`` times its source's size: sources
    are filled in order of size over weight, and the rest shares what those leave.
    All windows here run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights))
    cap = max_repeats * F.col("source_size")
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy(F.lit(0))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        totals.withColumn("weight", weight)
        .withColumn("ratio", cap / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    # The level rises while sources are full and falls after the first that is not.
    level = F.max("level").over(everyone)
    target = F.least(cap.cast("double"), F.col("weight") * level)
    upto = Window.orderBy(F.col("source").asc_nulls_last())
    return (
        filled.withColumn("target", target)
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("high", F.sum("target").over(upto))
        .withColumn("low", F.col("high") - F.col("target"))
        .select("source", "source_size", "target", "quota", "low", "high")
    )


def slot_schedule(targets: DataFrame, slot_words: int) -> DataFrame:
    """The mix's slots: (slot, source_key, turn) with turn counting a source's slots from 0.

    Every source that is owed words gets one slot first, so none is left out; the others
    follow the golden-ratio sequence.  Turns are numbered in runs of slots and then offset by
    the runs before, so no task holds all slots of a source.
    """
    spark = targets.sparkSession
    owed = targets.where("quota > 0").select(F.xxhash64("source", F.col("source").isNull()).alias("source_key"), "low", "high")
    total = owed.agg(F.max("high")).first()[0] or 0.0
    n = int(total // slot_words)
    point = F.expr(f"(slot * {GOLDEN}D) % 1D") * F.lit(float(total))
    drawn = spark.range(1, n + 1).select(F.col("id").alias("slot"), point.alias("point"))
    # Both sides are cut into cells of equal width, so a slot meets only the few sources of its cell.
    cells = max(CELLS, 4 * owed.count())
    cell = lambda at: F.floor(F.col(at) / F.lit((total or 1.0) / cells))
    bounds = owed.withColumn("cell", F.explode(F.sequence(cell("low"), cell("high"))))
    inside = (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))
    slots = drawn.withColumn("cell", cell("point")).join(bounds, "cell").where(inside).select("slot", "source_key")
    run = F.floor(F.col("slot") / SLOT_RUN)
    slots = slots.unionByName(owed.select(F.lit(0).cast("bigint").alias("slot"), "source_key"))
    counts = slots.groupBy("source_key", run.alias("run")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("source_key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source_key", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("source_key", "run").orderBy("slot"))
    return (
        slots.withColumn("run", run)
        .withColumn("inside", inside)
        .join(offsets, ["source_key", "run"])
        .select("slot", "source_key", (F.col("offset") + F.col("inside") - 1).alias("turn"))
    )


def shuffled_places(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``place``, a number of each row, and ``start``, the words before it in its source's shuffled order."""
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    keyed = documents.withColumns(
        {"source_key": F.xxhash64("source", F.col("source").isNull()), "order": order, "bucket": F.pmod(order, F.lit(BUCKETS))}
    )
    totals = keyed.groupBy("source_key", "bucket").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "source_key",
        "bucket",
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("words_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    upto = Window.partitionBy("source_key", "bucket").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        keyed.withColumns({"words_upto": F.sum("size").over(upto), "row": F.count("*").over(upto)})
        .join(offsets, ["source_key", "bucket"])
        .withColumn("start", F.col("words_before") + F.col("words_upto") - F.col("size"))
        .withColumn("place", F.col("rows_before") + F.col("row"))
        .drop("order", "bucket", "words_upto", "row", "words_before", "rows_before")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    slot_words: int = 1024,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``documents`` (doc_id, source, text) to ``weights``.

    Returns two tables.  The first has a row per document: doc_id, source, size in words,
    source_size, target (its source's) and taken, the words that the mix takes from it with
    repeats counted.  The second is the mix: for each slot the documents it takes words from,
    with the first word and the number of words.  Documents without words are never taken.
    Rows that repeat a doc_id, and rows without one, count as documents of their own.
    A source's taken words add up to its target, rounded, and reruns give the same mix.
    """
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "source_targets")
    schedule = stored(slot_schedule(targets, slot_words), "slots")
    turns = schedule.groupBy("source_key").agg(F.count("*").alias("turns"))
    wanted = targets.withColumn("source_key", F.xxhash64("source", F.col("source").isNull())).join(turns, "source_key", "left")
    placed = shuffled_places(sizes, seed).join(
        F.broadcast(wanted.drop("source", "low", "high")) if wanted.count() <= 10_000 else wanted.drop("source", "low", "high"),
        "source_key",
    )
    placed = stored(placed, "shuffled_documents")

    # Blocks have quota / turns words.  Both ends come from one formula, so blocks never overlap.
    edge = lambda turn: F.when(turn >= F.col("turns"), F.col("quota")).otherwise(
        F.floor(turn * (F.col("quota") / F.col("turns")))
    )
    first = F.col("pass") * F.col("source_size") + F.col("start")
    block = F.col("quota") / F.col("turns")
    near = F.sequence(
        F.greatest(F.floor(F.col("first") / block) - 1, F.lit(0)),
        F.least(F.floor(F.col("last") / block) + 1, F.col("turns") - 1),
    )
    parts = (
        placed.where("size > 0 and quota > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumns({"first": first, "last": first + F.col("size")})
        .where("first < quota")
        .withColumn("turn", F.explode(near))
        .withColumns({"from": F.greatest("first", edge(F.col("turn"))), "to": F.least("last", edge(F.col("turn") + 1))})
        .where("from < to")
        .select(
            "source_key", "turn", "place", "doc_id", (F.col("from") - F.col("first")).alias("first_word"),
            (F.col("to") - F.col("from")).alias("words"),
        )
    )
    mix = stored(parts.join(schedule, ["source_key", "turn"]), "mix")
    taken = mix.groupBy("source_key", "place").agg(F.sum("words").alias("taken"))
    report = placed.join(taken, ["source_key", "place"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
    return report, mix.select("slot", "turn", "doc_id", "first_word", "words")
