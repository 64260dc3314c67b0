"""Exact top-k search by inner product with the threshold algorithm.

Every block of vectors is held as one sorted list per dimension. A query walks down all lists at
once, from the end where its own component gains most, and scores each vector that it meets. No
vector further down can score more than the sum of what the lists still offer, so the walk ends
as soon as that bound falls below the query's k-th best score. The k-th score is carried from
block to block; each task returns the best k of its rows, and the best of those are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.session import materialise

#: Components in one block of lists; bounds a task's memory whatever the vectors' length.
_BLOCK_COMPONENTS = 1 << 20


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x), one row for each vec_id.

    Left out are rows without vec_id, null vectors and vectors with a null or non-finite
    component. Of different vectors under one vec_id the greatest counts."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        vectors.select("vec_id", "embedding")
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(sound)
        .select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of equal length; a shorter vector ends in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


class SortedLists:
    """A block of vectors with the order of its rows by each dimension."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.rising = np.argsort(matrix, axis=0, kind="stable")
        self.values = np.take_along_axis(matrix, self.rising, axis=0)
        # Floating-point products are exact, and faster, while every sum stays below 2 ** 53.
        self.largest = float(np.abs(matrix).max(initial=0))
        self.as_float = matrix.astype(np.float64)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.largest * float(np.abs(query).sum()) < 1 << 53:
            return (self.as_float[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.matrix[rows] @ query

    def best(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best k rows other than `query_id`, ties to the smaller id. Rows
        scoring below `least` may be left out."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        falls = query[used] > 0
        seen = self.ids == query_id
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, reached = max(1, 2 * k // max(1, len(used))), 0
        while True:
            depth = min(depth, n) if len(used) else n
            met = np.zeros(n, bool)
            if len(used):
                span = np.arange(reached, depth)[:, None]
                met[self.rising[np.where(falls, n - 1 - span, span), used]] = True
            else:
                met[:] = True
            rows = np.flatnonzero(met & ~seen)
            seen |= met
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, self.scores(rows, query)])
            if len(ids) > k:
                kept = scores >= np.partition(scores, -k)[-k]
                ids, scores = ids[kept], scores[kept]
            if depth == n or seen.all():
                break
            offered = self.values[np.where(falls, n - depth, depth - 1), used]
            products = offered.astype(np.float64) * query[used]
            # The last term covers what rounding may take from the sum.
            bound = float(products.sum() + 1e-12 * np.abs(products).sum())
            kth = int(scores.min()) if len(scores) >= k else None
            if max((x for x in (kth, least) if x is not None), default=-math.inf) > bound:
                break
            reached, depth = depth, 4 * depth
        return _first(ids, scores, k)


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([ids, -scores])[:k]
    return ids[order], scores[order]


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 10, max_queries: int = 20_000, tasks: int | None = None
) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` rows of `vectors` with the greatest inner product
    with each row of `queries`, both as `scaled_vectors` gives them; ties go to the smaller
    vec_id. A row is no answer to a query with its own vec_id.

    Fewer rows than k give fewer answers, empty tables none. Vectors of different lengths count
    as ending in zeros. Scores must fit 64 bits. Queries are sent to the tasks in blocks of at
    most `max_queries`, with one pass over the vectors for each, so what a task holds stays
    bounded for any number of queries and vectors."""
    spark = vectors.sparkSession
    tasks = tasks or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    )
    vectors = materialise(vectors.repartition(tasks, "vec_id"), "vectors")
    queries = materialise(queries, "vector-queries")
    blocks = max(1, math.ceil(queries.count() / max_queries))
    found = []
    for block in range(blocks):
        held = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        asked = spark.sparkContext.broadcast(
            (held["vec_id"].to_numpy(), _matrix(held["vector"].combine_chunks()))
        )

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            query_ids, rows = asked.value
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(query_ids)
            for batch in batches:
                width = int(np.diff(batch["vector"].offsets.to_numpy()).max(initial=1))
                size = max(1, _BLOCK_COMPONENTS // max(1, width))
                for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
                    matrix = _matrix(part["vector"])
                    lists = SortedLists(part["vec_id"].to_numpy(), matrix)
                    for i, query_id in enumerate(query_ids):
                        query = np.zeros(matrix.shape[1], np.int64)
                        shared = min(len(query), rows.shape[1])
                        query[:shared] = rows[i, :shared]
                        ids, scores = best[i]
                        least = int(scores[-1]) if len(scores) == k else None
                        more_ids, more = lists.best(query_id, query, k, least)
                        best[i] = _first(np.concatenate([ids, more_ids]), np.concatenate([scores, more]), k)
            for i, (ids, scores) in enumerate(best):
                if len(ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), query_ids[i])), pa.array(ids), pa.array(scores)],
                        ["query_id", "vec_id", "score"],
                    )

        found.append(
            materialise(
                vectors.mapInArrow(search, "query_id long, vec_id long, score long"), "nearest"
            )
        )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
