"""The corpus pipeline and the jobs over a folder of tables."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F
from creditlake.llm import jobs, mixing
from creditlake.sources.readers import read_table


def test_pipeline_keeps_the_columns_and_narrows_the_corpus(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        docs = read_table(spark, data_dir, "documents")
        before, columns = docs.count(), docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, data_dir)
            assert docs.columns == columns
        assert 0 < docs.count() < before


def test_mixed_corpus_has_the_words_of_the_mix(spark):
    """Pieces put together again, pass by pass, give the texts they were cut from. Texts are made up."""
    texts = {i: "".join(f"w{i}x{k}" + " \n\t"[k % 3] for k in range(40 + 13 * i)) for i in range(30)}
    rows = [(i or None, text, "abc"[i % 3], 0, 1) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, n_chars bigint, slot int")
    pieces = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    taken, _ = mixing.mix_sources(docs)
    assert sum(len(r.text.split()) for r in pieces) == taken.agg(F.sum("taken")).first()[0]
    for r in pieces:
        assert r.text in texts[r.doc_id or 0]
        assert r.text.split() == texts[r.doc_id or 0].split()[r.first_word : r.first_word + r.words]
        assert r.n_chars == len(r.text)


def test_pipeline_of_an_empty_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0


def test_document_jobs_return_one_row_per_document(spark, data_root):
    odd = os.path.join(data_root, "odd")
    n = read_table(spark, odd, "documents").count()
    for job in (jobs.quality_scores, jobs.toxicity_scores, jobs.token_counts, jobs.benchmark_contamination, jobs.source_mix):
        assert job(spark, odd).count() == n
