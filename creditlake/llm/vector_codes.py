"""Product quantization of vectors in exact integer arithmetic.

Vectors are cut into parts, and each part is replaced by the number of its nearest codebook
entry.  Distinct parts are kept in lexicographic order, so they form a trie: parts that start
alike share the distances of that start to all entries.  A walk over the trie adds one
dimension at a time; at a leaf the nearest entry is found once for all copies of the part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.storage import stored

LARGEST = 2**26
LEAVES = 1024


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """Every component times ``scale``, rounded down and held within 2^26 on either side."""
    limit = F.lit(float(LARGEST))
    return F.transform(
        vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, limit), -limit)).cast("int")
    )


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    number = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < number, F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part, ties to the lower number, and its squared distance.

    ``parts`` are distinct and in lexicographic order.  The trie is walked depth first, a
    branch of at most ``LEAVES`` leaves at a time.
    """
    differs = np.append(np.ones((1, parts.shape[1]), bool), parts[1:] != parts[:-1], axis=0)
    starts_node = np.logical_or.accumulate(differs, axis=1)
    codes, distances = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), LEAVES):
        leaves = parts[at : at + LEAVES]
        starts = starts_node[at : at + LEAVES].copy()
        starts[0] = True
        node, shared = np.zeros(len(leaves), np.int64), np.zeros((1, len(entries)), np.int64)
        for k in range(parts.shape[1]):
            heads = np.flatnonzero(starts[:, k])
            shared = shared[node[heads]] + (leaves[heads, k, None] - entries[:, k]) ** 2
            node = np.cumsum(starts[:, k]) - 1
        found = shared.argmin(axis=1)[node]
        codes[at : at + LEAVES], distances[at : at + LEAVES] = found, shared[node, found]
    return codes, distances


def _part_sums(parts: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Sum and number of the parts nearest to each entry, from distinct parts (position, part, copies)."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for batch in batches:
            positions = batch["position"].to_numpy()
            for k in np.unique(positions):
                own = batch.filter(pa.array(positions == k))
                values = own["part"].flatten().to_numpy().astype(np.int64).reshape(len(own), -1)
                copies = own["copies"].to_numpy()[:, None]
                codes, _ = nearest_entries(values, codebooks[k])
                np.add.at(totals[k], codes, np.append(values, np.ones_like(copies), axis=1) * copies)
        for k, total in enumerate(totals):
            used = np.flatnonzero(total[:, -1])
            columns = [np.full(len(used), k, np.int32), used.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                ["position", "entry", "sums"],
            )

    found = parts.mapInArrow(assign, "position int, entry int, sums array<bigint>")
    cells = found.select("position", "entry", F.posexplode("sums").alias("k", "value"))
    return cells.groupBy("position", "entry", "k").agg(F.sum("value").alias("value"))


def fit_codebooks(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, n_rounds: int = 4) -> list[np.ndarray]:
    """Codebooks of equally long vectors (vec_id, vector), one array of entries for each part.

    They start as the parts of the ``n_entries`` smallest ids.  Every round assigns all distinct
    parts, then moves each entry to the mean of its parts, rounded down; unused entries stay.
    Only the codebooks and their sums come to the Spark driver.
    """
    first = vectors.orderBy("vec_id", "vector").limit(n_entries).collect()
    width = len(first[0].vector)
    bounds = [k * width // n_parts for k in range(n_parts + 1)]
    start = np.array([r.vector for r in first], np.int64)
    codebooks = [start[:, a:b].copy() for a, b in zip(bounds, bounds[1:])]
    cut = F.array(
        *(
            F.struct(F.lit(k).alias("position"), F.slice("vector", a + 1, b - a).alias("part"))
            for k, (a, b) in enumerate(zip(bounds, bounds[1:]))
        )
    )
    distinct = vectors.select(F.inline(cut)).groupBy("position", "part").agg(F.count("*").alias("copies"))
    in_order = distinct.repartitionByRange("position", "part").sortWithinPartitions("position", "part")
    parts = stored(in_order, "vector_parts")
    for _ in range(n_rounds):
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for r in _part_sums(parts, codebooks).collect():
            sums[r.position][r.entry, r.k] = r.value
        for book, total in zip(codebooks, sums):
            used = total[:, -1] > 0
            book[used] = total[used, :-1] // total[used, -1:]
    return codebooks


def encoder(codebooks: list[np.ndarray]):
    """Column function from integer vectors, as long as the codebooks' entries together, to (code, error).

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance between
    the vector and its entries.
    """
    bounds = np.cumsum([0, *(book.shape[1] for book in codebooks)])

    @F.arrow_udf("struct<code:string,error:bigint>")
    def encode(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), bounds[-1])
        codes, errors = np.empty((len(vectors), len(codebooks)), np.uint8), np.zeros(len(vectors), np.int64)
        for k, book in enumerate(codebooks):
            parts, copies = np.unique(values[:, bounds[k] : bounds[k + 1]], axis=0, return_inverse=True)
            found, distances = nearest_entries(parts, book)
            codes[:, k], errors = found[copies], errors + distances[copies]
        columns = [pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    return encode


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, comma-joined as decimals."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def compress(embeddings: DataFrame, n_parts: int = 4, n_rounds: int = 4) -> DataFrame:
    """Codes of all embeddings (vec_id, embedding, label, any other columns).

    Returns vec_id, code, error, label_error (the error summed over equal labels, NULLs together)
    and codebooks_sha256.  Vectors that are NULL, or hold NULL or non-finite components, are left
    out, and so are those of another length than the vector of the smallest id.  Components are
    held within 2^16.  Repeated rows each get a row and a weight; a length that ``n_parts`` does
    not divide gives parts that differ by one; an empty table gives an empty result.
    """
    vector = integer_vector(F.col("embedding"))
    vectors = embeddings.where(usable(F.col("embedding"))).select("vec_id", "label", vector.alias("vector"))
    width = vectors.select(F.min_by(F.size("vector"), F.struct("vec_id", "vector"))).first()[0]
    if not width:
        return vectors.limit(0).selectExpr("vec_id", "'' code", "0L error", "0L label_error", "'' codebooks_sha256")
    vectors = vectors.where(F.size("vector") == width)
    codebooks = fit_codebooks(vectors, n_parts=n_parts, n_rounds=n_rounds)
    coded = stored(vectors.select("vec_id", "label", encoder(codebooks)("vector").alias("coded")), "vector_codes")
    coded = coded.select("vec_id", "label", "coded.*")
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
