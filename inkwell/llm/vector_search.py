"""Exact search for the vectors with the highest inner products.

Vectors are stored by dimension: a block of candidates is a table with a row per
dimension. For a block of queries the scores are built up a few dimensions at a
time. By the Cauchy-Schwarz inequality the rest of a score can't exceed the
product of the norms of the remaining parts, so after each step every query
drops the candidates that can no longer reach its best ones, and the next
dimensions are read for the others only. The result is exact.

Components are scaled and rounded down to integers, so scores are exact too.
Null vectors and those with null or non-finite components take no part. The few
with very large components are compared one by one in integers of any size; scores
beyond 64 bits count as the largest or smallest number that 64 bits hold.
Shorter vectors are as if filled up with zeros. Equal scores are ranked by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.llm.rows import read_table
from inkwell.plans.workspace import checkpointed

CANDIDATES, QUERIES = 8192, 512
STEP = 16
HUGE = 1e300
BLOCK = "block long, ids binary, dims int, cells binary"


def scaled(vectors: DataFrame, factor: int = 64) -> DataFrame:
    """(vec_id, cells) of the vectors that can be searched; cells are rounded down later."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(usable & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double") * factor).alias("cells"))


def _packed_block(group: pa.Table) -> pa.Table:
    """A block of vectors as one row, its cells ordered by dimension."""
    lists = group["cells"].combine_chunks()
    flat, length = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    cells = np.zeros((len(length), max(1, length.max())))
    cells[np.arange(cells.shape[1]) < length[:, None]] = np.clip(np.floor(flat), -HUGE, HUGE)
    ids = group["vec_id"].combine_chunks().to_numpy()
    return pa.table({"block": group["block"][:1], "ids": pa.array([ids.tobytes()], pa.binary()),
                     "dims": pa.array([cells.shape[1]], pa.int32()), "cells": pa.array([cells.T.tobytes()], pa.binary())})


def _blocks(vectors: DataFrame, n: int) -> DataFrame:
    return vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n))).groupBy("block").applyInArrow(_packed_block, BLOCK)


def _is_large(x: np.ndarray, dims: int) -> np.ndarray:
    """Vectors whose products with each other might not fit 64 bits."""
    return np.abs(x).max(axis=0, initial=0) ** 2 * max(dims, 1) >= 2.0**62


def best_with_large(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``best_of_block`` with components of any size. A query may come several
    times, with its best among different candidates."""
    dims = min(len(q), len(c))
    q, c = q[:dims], c[:dims]
    large_q, large_c = _is_large(q, dims), _is_large(c, dims)
    yield from best_of_block(q_ids[~large_q], q[:, ~large_q], c_ids[~large_c], c[:, ~large_c], k)
    whole = np.frompyfunc(int, 1, 1)
    for asked, there in ((large_q, ~large_c), (np.ones_like(large_q), large_c)):
        if asked.any() and there.any():
            ids, columns = c_ids[there], whole(c[:, there])
            for query, vector in zip(q_ids[asked], q[:, asked].T):
                score = np.clip(whole(vector) @ columns, -(1 << 63), (1 << 63) - 1).astype(np.int64)
                # Ascending by the score's complement, since the smallest number has no negative.
                best = [i for i in np.lexsort((ids, ~score)) if ids[i] != query][:k]
                yield int(query), ids[best], score[best]


def best_of_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ``k`` best candidates and their scores; ``q`` and ``c``
    have a row per dimension."""
    dims = min(len(q), len(c))
    small = np.abs(q).max(initial=0).astype(float) * np.abs(c).max(initial=0) * max(dims, 1) < 2.0**53
    kind = np.float64 if small else np.int64  # both exact; the first is much faster
    q, c = q[:dims].astype(kind), c[:dims].astype(kind)
    # What is left of each norm after every step, a little too large rather than too small.
    left = lambda x: [np.sqrt((x[d:].astype(float) ** 2).sum(axis=0)) * (1 + 1e-9) for d in range(STEP, dims + STEP, STEP)]
    q_left, c_left = left(q), left(c)
    start = q[:STEP].T @ c[:STEP]
    for i, query in enumerate(q_ids):
        at, score = np.flatnonzero(c_ids != query), start[i]
        score = score[at]
        for step, d in enumerate(range(STEP, dims + STEP, STEP)):
            slack = q_left[step][i] * c_left[step][at]
            if len(at) > k:
                reached = np.partition(score - slack, len(at) - k)[len(at) - k]
                alive = score + slack >= reached
                at, score = at[alive], score[alive]
            if d < dims:
                score = score + q[d : d + STEP, i] @ c[d : d + STEP, at]
        best = np.lexsort((c_ids[at], -score))[:k]
        yield int(query), c_ids[at[best]], score[best].astype(np.int64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other vectors with the highest
    inner product with each query vector. ``vectors`` as from ``scaled``."""
    vectors = checkpointed(vectors, "search-vectors")
    queries = vectors.where(is_query)
    n_candidates, n_queries = -(-vectors.count() // CANDIDATES) or 1, -(-queries.count() // QUERIES) or 1
    candidates = checkpointed(_blocks(vectors, n_candidates), "search-candidates")
    asked = _blocks(queries, n_queries).select(*[F.col(c).alias(f"q_{c}") for c in candidates.columns])
    # Every block of queries meets every block of candidates, each pair in one task.
    pairs = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_candidates - 1).cast("long")))).join(
        candidates, "block").repartition(n_candidates * n_queries if n_candidates * n_queries < 10_000 else 10_000)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cells = lambda p: np.frombuffer(row[f"{p}cells"], np.float64).reshape(row[f"{p}dims"], -1)
                ids = lambda p: np.frombuffer(row[f"{p}ids"], np.int64)
                for query, found, score in best_with_large(ids("q_"), cells("q_"), ids(""), cells(""), k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), query)), pa.array(found), pa.array(score)], names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(work, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    return nearest(scaled(read_table(spark, root, "embeddings")), F.col("vec_id") % 20 == 0)
