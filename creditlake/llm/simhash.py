"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two 64-bit fingerprints at most 4 bits apart share a value that is at most 2 bits from
each.  So every fingerprint emits all values within 2 bits, and fingerprints that meet at a
value are linked.  2,081 values per fingerprint are too many to shuffle one by one.  They
are shuffled by their leading bits instead: a fingerprint goes once to every bucket in which
some of its values lie, and the bucket's task enumerates and matches the values.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.components import connected_components
from creditlake.llm.storage import stored

BITS = 64
SEED = 42
CHUNK = 1 << 16  # shingles counted at a time
MEETINGS = 1 << 21  # values that a task enumerates at a time


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash of word shingles, as a signed long; 0 without words.

    Text is lower-cased for A to Z and split at ASCII white space.  A text of fewer words
    than a shingle counts as one shingle.  A bit is set if over half the hashes have it.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).to_pylist()
        return pa.array(np.array([_simhash(t, shingle) for t in raw], np.uint64).view(np.int64), pa.int64())

    return hashed(F.coalesce(text, F.lit("")))


def _simhash(raw: bytes, shingle: int) -> int:
    words = raw.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(last), CHUNK):
        part = zip(starts[i : i + CHUNK].tolist(), last[i : i + CHUNK].tolist(), strict=False)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in part], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(last)).tobytes(), "big")


def near_duplicates(documents: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Add ``fingerprint`` and ``component_id`` to documents (doc_id, text, any other columns).

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and a
    component is named by its smallest doc_id (NULL if none of its documents has an id).
    ``text`` is kept only if other columns come with it.  NULL text counts as empty; all
    texts without words share fingerprint 0.
    """
    extra = [c for c in documents.columns if c not in ("doc_id", "text", "fingerprint", "component_id")]
    kept = ["doc_id", *(["text", *extra] if extra else [])]
    marked = stored(documents.select(*kept, fingerprint(documents["text"], shingle).alias("fingerprint")), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    links = near_pairs(nodes.select("fingerprint"), max_distance)
    joined = connected_components(links)
    members = nodes.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = stored(members.join(first, "component").select("fingerprint", "component_id"), "components")
    return marked.join(found, "fingerprint").select(*kept, "fingerprint", "component_id")


def one_per_group(documents: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates.

    Rows that repeat a doc_id are one document, of which one row stays.
    """
    names = [f"c{i}" for i in range(len(documents.columns))]
    ids = dict(zip(documents.columns, names, strict=True))
    plain = documents.toDF(*names).withColumnRenamed(ids["doc_id"], "doc_id").withColumnRenamed(ids["text"], "text")
    groups = near_duplicates(plain.withColumn("all", F.lit(True)), shingle, max_distance)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["doc_id", "fingerprint"])
    own = {ids["doc_id"]: "doc_id", ids["text"]: "text"}
    return first.select(*(F.col(own.get(n, n)).alias(c) for c, n in ids.items()))


def near_pairs(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_distance`` bits apart.

    Fingerprints that meet at a value are all within the distance of the one that is nearest to
    it, so links to that one join them as well as all pairs would, and each task links its chains to their smallest
    fingerprint.  The number of leading bits follows the
    number of fingerprints, which keeps the buckets' size steady as data grows.
    """
    reach = max_distance // 2 + max_distance % 2
    per_fingerprint = sum(math.comb(BITS, k) for k in range(reach + 1))
    total = fingerprints.count() * per_fingerprint
    lead = min(24, max(4, math.ceil(math.log2(max(2, total / MEETINGS)))))
    flips = [m for m in range(1 << lead) if m.bit_count() <= reach] if lead <= 16 else _flips(lead, reach).tolist()
    prefix = F.shiftrightunsigned("fingerprint", BITS - lead)
    buckets = F.transform(F.array(*map(F.lit, map(int, flips))), lambda m: prefix.bitwiseXOR(m.cast("bigint")))

    def meet(bucket: pa.Table) -> pa.Table:
        values = np.sort(bucket["fingerprint"].to_numpy().view(np.uint64))
        place = np.uint64(bucket["bucket"][0].as_py())
        left = reach - np.bitwise_count((values >> np.uint64(BITS - lead)) ^ place).astype(int)
        a, b = _meetings(values, left, BITS - lead, max_distance, reach)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (
        fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .applyInArrow(meet, "a bigint, b bigint")
        .distinct()
    )


def _flips(bits: int, most: int) -> np.ndarray:
    """All masks over the lowest ``bits`` bits with at most ``most`` bits set, fewest first."""
    out = layer = np.zeros(1, np.uint64)
    for _ in range(most):
        top = np.array([int(m).bit_length() for m in layer])
        layer = np.concatenate([layer[top <= i] | np.uint64(1 << i) for i in range(bits)] or [layer[:0]])
        out = np.concatenate([out, layer])
    return out


def _meetings(values: np.ndarray, left: np.ndarray, bits: int, max_distance: int, reach: int):
    """Links between values that meet when each may flip ``left`` of its lowest ``bits`` bits.

    All values agree in what stands above these bits once their flips there are made.  A
    bucket with more variants than fit is halved by its next bit, so memory stays bounded.
    """
    if len(values) < 2:
        return values[:0], values[:0]
    sizes = [sum(math.comb(bits, k) for k in range(r + 1)) for r in range(reach + 1)]
    if bits and np.take(sizes, left).sum() > MEETINGS:
        bit = (values >> np.uint64(bits - 1)) & np.uint64(1)
        halves = []
        for side in (0, 1):
            rest = left - (bit != side)
            halves.append(_meetings(values[rest >= 0], rest[rest >= 0], bits - 1, max_distance, reach))
        return tuple(map(np.concatenate, zip(*halves, strict=True)))
    masks = _flips(bits, reach)
    low = values & np.uint64((1 << bits) - 1)

    def variants(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [(chosen[left[chosen] == r], masks[: sizes[r]]) for r in range(reach + 1)]
        where = np.concatenate([np.repeat(own, len(m)) for own, m in parts])
        return where, np.concatenate([(low[own][:, None] ^ m).ravel() for own, m in parts])

    # Sorting hash and row number in one integer is fast, and finds all rows that may meet another.
    where, met = variants(np.arange(len(values)))
    row_bits = np.uint64(max(1, int(len(values)).bit_length()))
    key = (met * np.uint64(0x9E3779B97F4A7C15)) >> row_bits << row_bits | where.astype(np.uint64)
    key.sort()
    same = key[1:] >> row_bits == key[:-1] >> row_bits
    rows = key & ((np.uint64(1) << row_bits) - np.uint64(1))
    chosen = np.unique(np.concatenate([rows[1:][same], rows[:-1][same]])).astype(np.int64)
    # Only these are matched by their exact values.
    where, met = variants(chosen)
    # Of an odd distance only one side may flip the larger half, so such rows are linked to one that did not.
    far = reach - left[where] + np.bitwise_count(met ^ low[where]) > max_distance // 2
    order = np.lexsort((far, met))
    where, met, far = where[order], met[order], far[order]
    same = np.concatenate([[False], met[1:] == met[:-1]])[: len(met)]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(met))))
    linked = same & ~far[first]
    a, b = where[first[linked]], where[linked]
    label = np.arange(len(values))
    while len(a):
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            break
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]
