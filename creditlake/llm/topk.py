"""Exact search for the vectors with the largest inner product, by distance to pivots.

One added coordinate gives all vectors the same length, which turns the largest inner
product into the smallest distance.  Every vector is filed under its nearest pivot and its
distance to it, in rings.  By the triangle inequality a ring's distances bound the score of
all its vectors, so a query first reads its most promising rings and then only those whose
bound reaches the scores found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.storage import stored

RINGS = 12
BLOCK_ROWS = 4096  # vectors of a ring that one task compares at a time
QUERY_ROWS = 1 << 16  # queries of a ring that one task holds


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component as a long, NULL if the vector holds NULL or non-finite values."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as float64, shorter vectors padded by zeros."""
    column = lists.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy().astype(float)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 24) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query.

    ``vectors`` has (vec_id, vector) with whole numbers; ``is_query`` marks the queries, which
    never find themselves.  Returns (query_id, rank, vec_id, score), ties in order of vec_id.
    Rows with NULL in either column take no part, and shorter vectors count as padded by zeros.
    Scores are exact below 2**53.
    """
    rows = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null").distinct()
    rows = stored(rows.withColumn("is_query", is_query), "vectors")
    # Of equal vectors only the first k + 1 can be among the k best of any query.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = stored(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1), "distinct_vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    chosen = distinct.where("copy = 1").orderBy(F.xxhash64("vec_id")).limit(pivots).select("vector").toArrow()
    centre = _lifted(_matrix(chosen["vector"], width), longest)
    filed = stored(_filed(distinct, centre, width, longest), "filed_vectors")
    edges = filed.agg(F.percentile_approx("distance", [i / RINGS for i in range(1, RINGS)], 1000)).first()[0]
    ring = sum(((F.col("distance") > e).cast("int") for e in edges), F.lit(0))
    index = stored(filed.withColumn("ring", ring), "vector_index")
    rings = index.groupBy("cell", "ring").agg(F.min("distance"), F.max("distance"), F.count("*")).orderBy("cell", "ring").collect()
    bounds = np.array([list(map(float, r)) for r in rings])  # at most pivots * RINGS rows

    # Equal queries are searched once, for k + 1 results, of which each then leaves out itself.
    asked = rows.where("is_query").groupBy("vector").agg(F.min("vec_id").alias("query"))
    asked = stored(asked.withColumn("reached", F.lit(None).cast("double")), "queries")
    near = stored(_best(_compared(_visits(asked, bounds, centre, width, longest, k), index, bounds, width, k), k), "nearest_rings")
    reached = near.where(F.col("place") == k + 1).select("query", F.col("score").cast("double").alias("reached"))
    again = asked.drop("reached").join(reached, "query", "left").select("vector", "query", "reached")
    rest = _compared(_visits(again, bounds, centre, width, longest, k, later=True), index, bounds, width, k)
    best = stored(_best(near.drop("place").unionByName(rest), k), "best_vectors")
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector")
    members = queries.join(asked.select("vector", "query"), "vector").select("query_id", "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        members.join(best, "query")
        .where("query_id <> vec_id")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([rows, np.sqrt(np.maximum(longest - (rows**2).sum(axis=1), 0))])


def _distances(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    square = (rows**2).sum(axis=1)[:, None] + (centre**2).sum(axis=1) - 2 * rows @ centre.T
    return np.sqrt(np.maximum(square, 0))


def _filed(vectors: DataFrame, centre: np.ndarray, width: int, longest: float) -> DataFrame:
    """Add each vector's nearest pivot (``cell``) and its distance to it."""

    def file(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            far = _distances(_lifted(_matrix(table["vector"], width), longest), centre)
            cell = far.argmin(axis=1)
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], "cell": cell.astype(np.int32), "distance": far.min(axis=1)}
            )

    return vectors.select("vec_id", "vector").mapInArrow(file, "vec_id bigint, vector array<bigint>, cell int, distance double")


def _visits(asked: DataFrame, bounds: np.ndarray, centre, width: int, longest: float, k: int, later: bool = False) -> DataFrame:
    """Rings (cell, ring) that each query reads: at first those of the best bounds, later all others that may count."""

    def plan(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rows = _matrix(table["vector"], width)
            far = _distances(np.column_stack([rows, np.zeros(len(rows))]), centre)[:, bounds[:, 0].astype(int)]
            gap = np.maximum(np.maximum(far - bounds[:, 3], bounds[:, 2] - far), 0) * (1 - 1e-9)
            most = ((rows**2).sum(axis=1)[:, None] + longest - gap**2) / 2
            order = np.argsort(-most, axis=1, kind="stable")
            seen = np.cumsum(bounds[:, 4][order], axis=1) - bounds[:, 4][order]
            first = np.zeros(most.shape, bool)
            np.put_along_axis(first, order, seen < max(4 * k, BLOCK_ROWS // 4), axis=1)
            if later:
                least = np.array([-np.inf if x is None else x for x in batch["reached"].to_pylist()])
                first = ~first & (most * (1 + np.sign(most) * 1e-9) + 1e-3 >= least[:, None])
            query, ring = np.nonzero(first)
            yield pa.record_batch(
                {
                    "query": batch["query"].take(pa.array(query)),
                    "vector": batch["vector"].take(pa.array(query)),
                    "cell": bounds[ring, 0].astype(np.int32),
                    "ring": bounds[ring, 1].astype(np.int32),
                }
            )

    return asked.mapInArrow(plan, "query bigint, vector array<bigint>, cell int, ring int")


def _compared(visits: DataFrame, index: DataFrame, bounds: np.ndarray, width: int, k: int) -> DataFrame:
    """The best k + 1 scores of every visit, comparing blocks of a ring with blocks of its queries."""
    asking = visits.groupBy("cell", "ring").agg(F.count("*")).collect()  # at most one row per ring
    n_queries = {(c, r): n for c, r, n in asking}
    blocks = visits.sparkSession.createDataFrame(
        [(int(c), int(r), int(n // BLOCK_ROWS) + 1, n_queries[c, r] // QUERY_ROWS + 1) for c, r, _, _, n in bounds.tolist() if (c, r) in n_queries],
        "cell int, ring int, parts int, shares int",
    )

    def spread(rows: DataFrame, own: str, split: str, number: str, others: str, other: str) -> DataFrame:
        """Rows in one of their own blocks, once for every block of the other side."""
        return (
            rows.join(F.broadcast(blocks), ["cell", "ring"])
            .withColumn(number, F.pmod(F.xxhash64(own), split).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
            .drop("parts", "shares")
        )

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, asked = rows["vec_id"].to_numpy(), queries["query"].to_numpy()
        out = []
        if len(ids) and len(asked):
            order = np.argsort(ids)
            ids, right = ids[order], _matrix(rows["vector"], width)[order].T
            left = _matrix(queries["vector"], width)
            for i in range(0, len(asked), BLOCK_ROWS):
                score = left[i : i + BLOCK_ROWS] @ right
                best = np.argsort(-score, axis=1, kind="stable")[:, : k + 1]
                out.append((np.repeat(asked[i : i + BLOCK_ROWS], best.shape[1]), ids[best].ravel(), np.take_along_axis(score, best, 1).ravel()))
        query, found, score = map(np.concatenate, zip(*out, strict=True)) if out else (np.zeros(0, int),) * 3
        return pa.table({"query": query.astype(np.int64), "vec_id": found.astype(np.int64), "score": score.astype(np.int64)})

    keys = ["cell", "ring", "part", "share"]
    return (
        spread(visits, "query", "shares", "share", "parts", "part")
        .groupBy(*keys)
        .cogroup(spread(index, "vec_id", "parts", "part", "shares", "share").groupBy(*keys))
        .applyInArrow(compare, "query bigint, vec_id bigint, score bigint")
    )


def _best(scores: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("place", place).where(F.col("place") <= k + 1)
