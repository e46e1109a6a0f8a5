"""Benchmark passages inside documents, by a prefix-filtered join of word shingles.

Every benchmark item is cut into windows of ten consecutive words.  The documents are read
once for the places where any three-word shingle of a window stands.  A window can only
occur where its rarest shingle does, so only those places become candidates.  A candidate is
confirmed if every other shingle of the window stands at its own place after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.storage import stored

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GAPS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
SHINGLE = 3
BROADCAST_SHINGLES = 1_000_000
KEY = ["text_hash", "text_hash2"]
RESULTS = ["n_words", "n_hit", "items"]


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, lower-cased for A to Z; NULL has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), LETTERS + GAPS, LETTERS.lower() + " " * len(GAPS))
    return F.array_remove(F.split(plain, " "), "")


def _shingle(own: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*(F.get(own, at + i) for i in range(width)))


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Distinct windows of benchmark items (item_id, text): their words, items and shingle width.

    An item of fewer words is one window; an item without words has none.
    """
    own = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)))
    return (
        own.where(F.size("w") > 0)
        .select("item_id", "w", F.explode(starts).alias("start"))
        .groupBy(F.slice("w", F.col("start") + 1, F.lit(window)).alias("w"))
        .agg(F.collect_set("item_id").alias("items"))
        .select("w", "items", F.size("w").alias("length"), F.least(F.size("w"), F.lit(SHINGLE)).alias("width"))
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``n_words, n_hit, items`` to documents (text, any other columns).

    ``n_hit`` counts the words inside an occurrence of a benchmark window, ``items`` are the
    sorted ids of the items found.  Results depend on the text alone, so copies are worked
    on once.  Items without an id add to the hits, not to ``items``.  Columns that already
    have one of these names are replaced.
    """
    names = _own_names(documents)
    found = _contamination(documents, benchmark, window)
    return found.select(*(F.col(n).alias(c) for n, c in names.items() if c not in RESULTS), *RESULTS)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents (text, any other columns) that hold no benchmark window, as they came."""
    names = _own_names(documents)
    clean = _contamination(documents, benchmark, window).where("n_hit = 0")
    return clean.select(*(F.col(n).alias(c) for n, c in names.items()))


def _own_names(documents: DataFrame) -> dict[str, str]:
    """The documents' columns by names that clash with none used here."""
    return {f"c{i}": c for i, c in enumerate(documents.columns)}


def _contamination(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``RESULTS`` beside the documents' columns, which are renamed as in ``_own_names``."""
    names = _own_names(documents)
    own_text = next(n for n, c in names.items() if c == "text")
    documents = documents.toDF(*names)
    windows = stored(benchmark_windows(benchmark, window), "benchmark_windows")
    text = F.coalesce(own_text, F.lit(""))
    keyed = documents.withColumns({KEY[0]: F.xxhash64(text), KEY[1]: F.xxhash64(F.lit(1), text)})
    texts = keyed.select(*KEY, words(F.col(own_text)).alias("w"))
    widths = [r.width for r in windows.select("width").distinct().orderBy("width").collect()]  # at most SHINGLE rows
    found = [_occurrences(texts, windows.where(F.col("width") == width), width) for width in widths]
    none = F.array().cast("array<string>")
    counted = keyed.withColumn("n_words", F.size(words(F.col(own_text))).cast("bigint"))
    if not found:
        return counted.drop(*KEY).withColumns({"n_hit": F.lit(0).cast("bigint"), "items": none})
    hits = stored(reduce(DataFrame.unionByName, found), "benchmark_hits")
    covered = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1))
    n_hit = hits.select(*KEY, covered.alias("at")).distinct().groupBy(*KEY).agg(F.count("*").alias("n_hit"))
    items = hits.select(*KEY, F.explode("items").alias("i")).groupBy(*KEY).agg(F.sort_array(F.collect_set("i")).alias("items"))
    results = stored(n_hit.join(items, KEY, "left"), "benchmark_hits_by_text")
    return (
        counted.join(results, KEY, "left")
        .drop(*KEY)
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", none)})
    )


def _occurrences(texts: DataFrame, windows: DataFrame, width: int) -> DataFrame:
    """Occurrences (text key, start, length, items) of windows that have ``width``-word shingles."""
    offsets = F.sequence(F.lit(0), F.size("w") - width)
    shingles = stored(
        windows.withColumn("window", F.xxhash64("w"))
        .select("window", "length", "items", "w", F.explode(offsets).alias("offset"))
        .withColumn("shingle", _shingle(F.col("w"), F.col("offset"), width))
        .drop("w"),
        "benchmark_shingles",
    )
    distinct = shingles.select("shingle").distinct()
    # posexplode_outer, as the plain form makes Spark split every text twice.
    placed = texts.select("*", F.posexplode_outer("w").alias("at", "word")).select(
        *KEY, "at", _shingle(F.col("w"), F.col("at"), width).alias("shingle")
    )
    parts = -(-distinct.count() // BROADCAST_SHINGLES)  # one, unless the benchmark is too large to broadcast at once
    slices = [distinct.where(F.pmod("shingle", F.lit(parts)) == part) for part in range(parts)]
    places = stored(
        reduce(DataFrame.unionByName, [placed.join(F.broadcast(s), "shingle") for s in slices]).distinct(), "shingle_places"
    )
    frequency = places.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (
        shingles.join(frequency, "shingle", "left")
        .groupBy("window", "length", "items")
        .agg(F.min_by(F.struct("offset", "shingle"), F.struct(F.coalesce("n", F.lit(0)), "offset")).alias("r"))
        .select("window", "length", "items", "r.*")
    )
    start = (F.col("at") - F.col("offset")).alias("start")
    candidates = places.join(rarest, "shingle").select(*KEY, start, "window", "length", "items").where("start >= 0")
    expected = candidates.join(shingles.select("window", "offset", "shingle"), "window").withColumn(
        "at", F.col("start") + F.col("offset")
    )
    return (
        expected.join(places, [*KEY, "at", "shingle"], "left_semi")
        .groupBy(*KEY, "start", "window", "length", "items")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") == F.col("length") - width + 1)
        .select(*KEY, "start", "length", "items")
    )
