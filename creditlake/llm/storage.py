"""Intermediate tables and labelled samples that several operators need."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.sources.sinks import output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps then start from files that every executor can read, so neither a
    second use nor a lost executor repeats the work behind them.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each class, as (doc_id, text, label, weight).

    The choice follows a hash of ``doc_id``, so it is the same in every run.  Of texts that
    are copies of each other one is kept, a document labelled both ways is left out, and
    ``weight`` is the number of labelled rows that a sampled row stands for.
    """
    marked = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("_high"))
        .where("label = _high")
        .drop("_high")
    )
    chosen = [
        marked.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)
    ]
    weights = marked.groupBy("label").agg((F.count("*") / F.least(F.count("*"), F.lit(per_class))).alias("weight"))
    ids = chosen[0].unionByName(chosen[1]).join(F.broadcast(weights), "label")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(ids), "doc_id").select("doc_id", "text", "label", "weight")
    return _without_copies(stored(sample, f"{label}_sample"), f"{label}_sample_distinct")


def _without_copies(sample: DataFrame, name: str) -> DataFrame:
    """One text of each group of near copies in a bounded sample.

    Every text has eight min-hashes of its three-word shingles and joins the group of the
    one that most texts share, so thousands of edited copies fall into a few groups.
    """

    @F.arrow_udf("array<bigint>")
    def min_hashes(texts: pa.Array) -> pa.Array:
        odd = np.array([xxhash.xxh64_intdigest(b"", seed) | 1 for seed in range(8)], np.uint64)[:, None]
        out = []
        for text in texts.to_pylist():
            words = text.split()
            shingles = {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
            hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], np.uint64)
            out.append((hashes * odd).min(axis=1).view(np.int64).tolist())
        return pa.array(out, pa.list_(pa.int64()))

    order = F.xxhash64("doc_id", "text")
    hashes = sample.select("doc_id", order.alias("row"), F.explode(min_hashes("text")).alias("hash"))
    shared = hashes.groupBy("hash").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    groups = hashes.join(shared, "hash").groupBy("row").agg(F.max_by("first", F.struct("n", "hash")).alias("first"))
    kept = groups.select(F.col("first").alias("row")).distinct()
    return stored(sample.withColumn("row", order).join(kept, "row").dropDuplicates(["row"]).drop("row"), name)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))
