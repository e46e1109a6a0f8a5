"""Build a training corpus from a folder of raw tables.

The stages run in order.  Each gets the documents that the one before it kept, and its own
result is written as Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm import decontamination, jobs, lines, mixing, quality, simhash
from creditlake.llm.storage import stored
from creditlake.sources.readers import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score() >= jobs.QUALITY_THRESHOLD)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds too."""
    shorter = lines.remove_repeated_passages(docs)
    n_chars = F.when(F.col("removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", n_chars).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixed corpus: a row for each piece of a document that the mix takes, in slots of 1,024 words.

    ``text`` is the piece with its own spaces and line breaks.  Sources thus have their target
    shares, and a document of a small source stands in several passes.  ``slot``, ``turn`` and
    ``first_word`` give the order.  Documents are known by their ids, of which one may be NULL.
    """
    _, mix = mixing.mix_sources(docs)
    order = ["slot", "turn", "first_word", "words"]
    places = mix.select(F.col("doc_id").alias("mixed_id"), F.struct(*order).alias("piece"))
    pieces = docs.select(F.struct("*").alias("doc")).join(places, F.col("doc.doc_id").eqNullSafe(F.col("mixed_id")))
    words = F.regexp_extract_all("doc.text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    first, n = F.col("piece.first_word").cast("int") + 1, F.col("piece.words").cast("int")
    text = F.array_join(F.slice(words, first, n), "")
    others = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in ("text", "n_chars", *order)]
    cut = pieces.select(*others, text.alias("text"), "piece.*")
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns, *(c for c in order if c not in docs.columns))


STAGES = [
    ("quality", keep_good_quality),
    ("shared passages", remove_shared_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark contamination", remove_contaminated),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
