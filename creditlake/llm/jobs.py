"""Text preparation jobs over a folder of tables.

Every job takes (spark, data_dir) and reads ``documents``, ``labels``, ``benchmark``,
``conversations``, ``embeddings`` or ``pages`` there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm import (
    chat,
    decontamination,
    divergence,
    licences,
    lines,
    mixing,
    quality,
    simhash,
    tokens,
    topk,
    toxicity,
    vector_codes,
    warc,
)
from creditlake.llm.storage import held_out
from creditlake.sources.readers import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training text per logged conversation that no longer one continues."""
    return chat.render(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; every fifth label is held out for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality.fit_quality(documents, labels)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph that reads as a licence notice, with its family."""
    documents = read_table(spark, data_dir, "documents")
    model = licences.fit_licences(documents)
    return documents.select("doc_id", F.inline(licences.licence_notices(model, F.col("text"))))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, for the tokenizer in the folder ``TOKENIZER_DIR``."""
    count = tokens.token_count(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    text = F.col("text")
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", tokens.byte_length(text).alias("n_bytes"), count(text).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word window of a benchmark item."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.contamination(documents, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document; every fifth label is held out for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(documents, labels)
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.found().alias("found"))
    scored = found.withColumn("score", model.score(F.col("found.strength")))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted, "found.spans")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds too."""
    return lines.remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix weighted 5, 2, 1 over the sources takes from every document."""
    taken, _ = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source differs from the other sources of its language."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four codebook numbers, with the error that this makes."""
    return vector_codes.compress(read_table(spark, data_dir, "embeddings"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, make every record readable on its own, and read them back."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"))
    records = warc.read_records(warc.normalise(spark, archives))
    payload_bytes = F.coalesce(F.octet_length("payload").cast("bigint"), F.col("payload_bytes"))
    digest = F.coalesce(F.sha1("payload"), F.regexp_extract("digest", "^sha1:(.*)$", 1))
    return records.select(
        warc.page_id(F.col("record_id")).alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"),
    )
