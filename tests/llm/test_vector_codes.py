"""Product quantization, compared with distances to every entry."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from creditlake.llm import vector_codes
from creditlake.sources.readers import read_table


def codes_by_force(rows: list[tuple]) -> set[tuple]:
    rows = sorted(r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    parts = np.split(np.array([[math.floor(1024 * x) for x in r[1]] for r in rows]), 4, axis=1)
    books = [p[:256].copy() for p in parts]
    for last in (False,) * 4 + (True,):
        distances = [((p[:, None] - b) ** 2).sum(2) for p, b in zip(parts, books)]
        codes = [d.argmin(1) for d in distances]
        for p, b, c in zip(parts, books, codes):
            for entry in set() if last else set(c.tolist()):
                b[entry] = p[c == entry].sum(0) // (c == entry).sum()
    errors = sum(d.min(1) for d in distances)
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row[2]] += int(error)
    digest = vector_codes.digest(books)
    return {
        (r[0], bytes(int(c[i]) for c in codes).hex(), int(errors[i]), by_label[r[2]], digest) for i, r in enumerate(rows)
    }


def test_codes_equal_brute_force(spark, data_root):
    table = read_table(spark, os.path.join(data_root, "odd"), "embeddings")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", F.coalesce("label", F.lit(-1))).collect()]
    found = vector_codes.compress(table.fillna(-1, ["label"])).collect()
    assert {tuple(r) for r in found} == codes_by_force(rows)
    assert len(found) == len({r.vec_id for r in found})


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5, 0.25, 1.0], None), (2, [0.5, -0.5, 0.25, 1.0], None), (2, [0.5, -0.5, 0.25, 1.0], 1),
            (3, None, 1), (4, [nan, 0.0, 0.0, 0.0], 1), (5, [0.0, inf, 0.0, 0.0], 1), (6, [0.0, None, 0.0, 0.0], 1),
            (7, [1.0], 1), (8, [1e30, -1e30, 0.0, 0.0], 2), (9, [], 2)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumns(
        {"code": F.lit("x"), "error": F.lit("x"), "vector": F.lit("x")}
    )
    found = vector_codes.compress(table).collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 2, 8]
    assert {r.label_error for r in found} == {0}
    assert vector_codes.compress(table.limit(0)).count() == 0


def test_trie_walk_crosses_branches():
    draw = np.random.default_rng(3)
    parts = np.unique(draw.integers(-3, 4, (5000, 5)), axis=0)
    entries = draw.integers(-3, 4, (40, 5))
    distances = ((parts[:, None] - entries) ** 2).sum(2)
    codes, nearest = vector_codes.nearest_entries(parts, entries)
    assert len(parts) > vector_codes.LEAVES
    assert (codes == distances.argmin(1)).all() and (nearest == distances.min(1)).all()
