"""How far the sources of each language differ in the words they use.

Word counts of a language are a table of terms by sources.  Most of its cells repeat: a rare
word has the same few counts as many other rare words.  So terms with equal counts in every
source are merged, the rest are sorted to bring equal counts together, and every source
becomes a run-length column.  Two sources are compared run by run: where neither count
changes, the difference of one term is multiplied by the length of the run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.storage import stored

PENDING = 500_000
SCALE = 1_000_000_000
CELLS = 2_000_000
GROUP = ["lang", "source"]
TERM_COLUMNS = ["lang", "source", "term", "n", "docs"]
TYPES = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term, per (lang, source, term).

    A term is a run of letters and non-ASCII characters, lower-cased for A to Z.  Every task
    adds up its documents as it reads them and hands on up to ``PENDING`` terms at a time.
    """
    plain = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in (*GROUP, "text"))):
                n, docs = found[lang, source]
                terms = text.translate(plain).split()
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > PENDING:
                yield from handed_on(found)
                found.clear()
        yield from handed_on(found)

    def handed_on(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            columns = [[lang] * len(n), [source] * len(n), list(n), list(n.values()), [docs[term] for term in n]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], TERM_COLUMNS)

    texts = documents.select(*GROUP, F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "lang string, source string, term binary, n bigint, docs bigint")
    counted = counted.withColumn("term", F.col("term").cast("string"))
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column) -> Column:
    """Smoothed share of a count in billionths, exact for any size."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * SCALE, total) + 1


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """The same for an array, in two steps that stay within 64 bits up to a total of 2.9e14."""
    high = (counts + 1) * 31_250
    return high // total * 32_000 + high % total * 32_000 // total + 1


def compare_columns(counts: np.ndarray, lengths: np.ndarray, totals: list[int]) -> np.ndarray:
    """Divergence of every column of ``counts`` (rows by sources) from every other one.

    Row i stands for ``lengths[i]`` terms.  Rows are sorted with the least varied column first,
    which leaves the fewest runs.
    """
    varied = [len(np.unique(column)) for column in counts.T]
    order = np.lexsort([counts[:, k] for k in np.argsort(varied)[::-1]])
    counts, ends = counts[order], np.append(0, np.cumsum(lengths[order]))
    runs = []
    for column, total in zip(counts.T, totals):
        starts = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
        runs.append((starts, _shares(column[starts], total)))
    sums = np.zeros((len(runs), len(runs)), np.int64)
    for i, (starts, shares) in enumerate(runs):
        for j, (other_starts, other_shares) in enumerate(runs[:i]):
            cuts = np.union1d(starts, other_starts)
            p = shares[np.searchsorted(starts, cuts, "right") - 1]
            q = other_shares[np.searchsorted(other_starts, cuts, "right") - 1]
            terms = np.diff(ends[np.append(cuts, len(order))])
            sums[i, j] = ((p - q) ** 2 // q * terms).sum()
            sums[j, i] = ((p - q) ** 2 // p * terms).sum()
    return sums


def _pair_sums(columns: DataFrame, groups: dict[str, dict[str, int]]) -> DataFrame:
    """Divergences within each part of the vocabulary, as (lang, source, item, value)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in dict.fromkeys(langs):
                sources = {s: k for k, s in enumerate(groups[lang])}
                own = batch.filter(pa.array(langs == lang))
                step = max(1, CELLS // len(sources))
                for part in (own.slice(at, step) for at in range(0, len(own), step)):
                    cells, table = part["counts"].flatten(), np.zeros((len(part), len(sources)), np.int64)
                    rows = np.repeat(np.arange(len(part)), part["counts"].value_lengths())
                    table[rows, [sources[s] for s in cells.field("source").to_pylist()]] = cells.field("n")
                    found = compare_columns(table, part["terms"].to_numpy(), list(groups[lang].values()))
                    sums[lang] = sums.get(lang, 0) + found
        for lang, found in sums.items():
            names = list(groups[lang])
            for name, row in zip(names, found):
                others = [k for k, other in enumerate(names) if other != name]
                n = len(others)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * n, "source": [name] * n, "item": [names[k] for k in others], "value": row[others]}
                )

    schema = "lang string, source string, item string, value bigint"
    return columns.mapInArrow(compare, schema).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _totals(docs: DataFrame, kept: DataFrame, cells: DataFrame) -> DataFrame:
    """Occurrences of kept terms, plus one for each term, in every source and in its language."""
    by_source = cells.groupBy(*GROUP).agg(F.sum("n").alias("n"))
    by_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("in_lang"))
    sources = docs.select(*GROUP).distinct().join(by_source, GROUP, "left").join(by_lang, "lang", "left").fillna(0)
    total = F.greatest(F.col("n") + F.col("terms"), F.lit(1))
    return sources.select(*GROUP, total.alias("total"), (F.col("in_lang") + F.col("terms")).alias("lang_total"))


def source_divergence(documents: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare every source of a language with the others and with the whole language.

    Takes documents (text, lang, source, any other columns) and returns (lang, source, part,
    item, value, rank).  Part ``pair`` holds the divergence from every other source, part
    ``term`` the terms that the source overuses most.  Only terms in at least ``min_docs``
    documents of the language count.  NULL counts as the empty string in every column, so an
    unnamed source is a group too; a source without terms differs from others by its smoothed
    shares alone, and repeated rows count each time.  An empty table gives an empty result.

    Every task holds 8 bytes for each pair of sources of a language, and the Spark driver one
    number for each source; the result has a row for each pair.
    """
    docs = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", *GROUP)))
    by_source = F.sort_array(F.collect_list(F.struct("source", "n")))
    terms = term_counts(docs).groupBy("lang", "term")
    counted = terms.agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), by_source.alias("counts"))
    kept = stored(counted.where(F.col("docs") >= min_docs).drop("docs"), "kept_terms")
    cells = kept.select("lang", "term", "in_lang", F.inline("counts"))
    groups = stored(_totals(docs, kept, cells), "source_totals")

    by_lang: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.collect():
        by_lang[row.lang][row.source] = row.total
    # A column of no terms in every language gives each pair a row, whatever terms are kept.
    no_counts = F.array().cast(kept.schema["counts"].dataType).alias("counts")
    nothing = groups.select("lang").distinct().select("lang", no_counts, F.lit(0).cast("bigint").alias("terms"))
    merged = kept.groupBy("lang", "counts").agg(F.count("*").alias("terms")).unionByName(nothing)
    pairs = _pair_sums(merged.repartitionByRange("lang", "counts"), dict(by_lang))

    p, q = _share(F.col("n"), F.col("total")), _share(F.col("in_lang"), F.col("lang_total"))
    shares = cells.join(groups, GROUP).select(*GROUP, F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))
    overused = shares.where("p > q").select(*GROUP, "item", value.alias("value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    by_pair, by_term = (
        found.select(*GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
        for part, found in (("pair", pairs), ("term", overused))
    )
    return by_pair.unionByName(by_term.where(F.col("rank") <= top_terms))
