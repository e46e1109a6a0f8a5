"""Word use of sources, compared with counts and sums made one by one."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from creditlake.llm import divergence
from creditlake.sources.readers import read_table


def shares(counts: dict[str, int], kept: list[str]) -> dict[str, int]:
    total = sum(counts[t] for t in kept) + len(kept)
    return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}


def ranked(values: dict[str, int]) -> list[tuple[str, int, int]]:
    order = sorted(values, key=lambda item: (-values[item], item.encode()))
    return [(item, values[item], rank) for rank, item in enumerate(order, 1)]


def divergence_by_force(rows: list[tuple]) -> set[tuple]:
    docs, counts, out = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), set()
    for row in rows:
        text, lang, source = (x or "" for x in row)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        docs[lang].update(set(terms))
        counts[lang][source].update(terms)
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        q = shares(sum(sources.values(), Counter()), kept) if kept else {}
        p = {s: shares(n, kept) if kept else {} for s, n in sources.items()}
        for s in sources:
            pairs = {o: sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in sources if o != s}
            terms = {t: (p[s][t] - q[t]) ** 2 // q[t] for t in kept if sources[s][t] and p[s][t] > q[t]}
            out |= {(lang, s, "pair", *r) for r in ranked(pairs)}
            out |= {(lang, s, "term", *r) for r in ranked(terms)[:200]}
    return out


def test_divergence_equals_brute_force(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "odd"), "documents")
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    want = divergence_by_force([tuple(r) for r in docs.select("text", "lang", "source").collect()])
    assert len(found) == len(want)
    assert set(found) == want


def test_sources_without_terms_and_clashing_columns(spark):
    rows = [("Über A1b a", "x", "s"), ("a b", "x", None), ("a, b!", "x", "t"), ("", "x", "t"), (None, "x", "empty"),
            ("only here", None, "s"), ("123", None, "t"), ("a b", "x", None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumns(
        {c: F.lit(7) for c in ("n", "docs", "terms", "total", "counts", "value", "item")}
    )
    found = {tuple(r) for r in divergence.source_divergence(docs).collect()}
    assert found == divergence_by_force(rows)
    assert ("", "s", "pair", "t", 0, 1) in found
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    for count, total in ((0, 1), (10**13, 3 * 10**13 + 7), (2 * 10**14, 2 * 10**14 + 1)):
        assert divergence._shares(np.array([count]), total)[0] == 1 + 10**9 * (count + 1) // total
