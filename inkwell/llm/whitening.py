"""Whitening of embeddings: their main directions, each scaled to variance one.

The directions are found by Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors X, one row each. Starting from a direction v, products Xv and X'u in turn
give orthonormal directions v and u in which X is a bidiagonal matrix; the
singular values and vectors of that small matrix are those of X.

Only X is large. Each round reads its blocks once, forming Xw and X'(Xw) while a
block is in memory, and returns one number per dimension. A vector u has an entry
per row of X, so it's kept as the w with u = Xw: then u'(Xw) is w'(X'Xw), and all
u and v are made orthogonal to all earlier ones without another pass. Rounds end
when the wanted directions no longer change; a lost executor repeats its share of
one round.

Components become the integers floor(1024 * c) + 100000, so sums and deviations
are exact. Vectors that are null or hold null or non-finite components take no part.
Shorter vectors are as if filled up with zeros, and scaled components are held
within 62 bits. Repeated rows count as often as they occur. Directions without any
variance are left out, so few or equal vectors give fewer components, or none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.rows import read_table
from inkwell.plans.workspace import checkpointed

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Cells of a block of vectors, so that a block takes some 8 MB.
CELLS = 1 << 20
LARGEST = float(1 << 62)
#: Shares of the total variance and of the largest deviation that count as none.
NO_VARIANCE, NO_CHANGE = 1e-13, 1e-13

VALUES = "id int, value double"


@dataclass(frozen=True)
class Centre:
    """How many vectors there are, and their exact sum."""

    n: int
    sums: tuple[int, ...]

    def scaled_deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly; Python's integers where 64 bits might not do."""
        largest = max(int(np.abs(x).max(initial=0)) * self.n, *map(abs, self.sums))
        return x * self.n - np.array(self.sums) if largest < 1 << 62 else x.astype(object) * self.n - np.array(self.sums, object)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.scaled_deviations(x) / self.n).astype(float)

    def squared_distances(self, x: np.ndarray) -> list[int | None]:
        """Sums of squared scaled deviations; None where 64 bits don't hold them."""
        away = self.scaled_deviations(x)
        if int(np.abs(away).max(initial=0)) ** 2 * away.shape[1] >= 1 << 63:
            away = away.astype(object)
        return [int(d) if d < 1 << 63 else None for d in (away * away).sum(axis=1)]


def usable(vector: Column) -> Column:
    finite = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def vector_blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """(ids, cells): vectors as integers, many per row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            for at in range(0, len(lists), max(1, CELLS // dims)):
                part = lists.slice(at, max(1, CELLS // dims))
                flat, length = part.flatten().to_numpy(zero_copy_only=False), np.diff(part.offsets.to_numpy())
                cells = np.zeros((len(length), dims))
                cells[np.arange(dims) < length[:, None]] = flat
                x = np.clip(np.floor(cells * SCALE), -LARGEST, LARGEST).astype(np.int64) + OFFSET
                ids = pa.array([batch.column(0).slice(at, len(length)).to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes()], pa.binary())], names=["ids", "cells"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(work, "ids array<long>, cells binary")


def _totals(blocks: DataFrame, dims: int, values_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of a fixed number of values that ``values_of`` gives for each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cells in batch.column(0):
                values = values_of(np.frombuffer(cells.as_buffer(), np.int64).reshape(-1, dims))
                total = values if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total, pa.float64())], names=["id", "value"])

    rows = blocks.select("cells").mapInArrow(work, VALUES).groupBy("id").agg(F.sum("value").alias("value")).orderBy("id").collect()
    return np.array([row["value"] for row in rows])


def _centre(blocks: DataFrame, dims: int) -> Centre:
    """Sums of 32-bit halves fit 64 bits, so they are exact at any size."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in batch.column(0):
                x = np.frombuffer(cells.as_buffer(), np.int64).reshape(-1, dims)
                high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(dims), pa.int32()), pa.array(high), pa.array(low), pa.array(np.full(dims, len(x)))], names=["id", "high", "low", "n"])

    parts = blocks.select("cells").mapInArrow(work, "id int, high long, low long, n long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low", "n")]
    rows = parts.groupBy("id").agg(*exact).orderBy("id").collect()
    return Centre(int(rows[0]["n"]), tuple((int(r["high"]) << 32) + int(r["low"]) for r in rows)) if rows else Centre(0, ())


def _orthogonal(x: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):  # the second time removes what rounding left
        for b in basis:
            x = x - (b @ x) * b
    return x


def main_directions(multiply: Callable[[np.ndarray], np.ndarray], dims: int, total: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their directions (columns).

    ``multiply(w)`` is X'(Xw); ``total`` is the sum of all squared entries of X."""
    random = np.random.default_rng(0)
    right: list[np.ndarray] = []  # v
    left: list[tuple[np.ndarray, np.ndarray]] = []  # w and X'Xw for every u = Xw
    diagonal, above = [], []
    v, beta = random.normal(size=dims), 0.0
    v /= np.linalg.norm(v)
    while True:
        right.append(v)
        w = v - beta * left[-1][0] if left else v
        product = multiply(w)
        for _ in range(2):
            for known, known_product in left:
                share = known @ product
                w, product = w - share * known, product - share * known_product
        squared = w @ product
        alpha = float(np.sqrt(squared)) if squared > NO_VARIANCE * total else 0.0
        w, product = (w / alpha, product / alpha) if alpha else (0 * w, 0 * w)
        left.append((w, product))
        diagonal.append(alpha)

        rest = _orthogonal(product - alpha * v, right)
        beta = float(np.linalg.norm(rest))
        small = np.diag(diagonal) + np.diag(above, 1)
        u, sizes, directions = np.linalg.svd(small)
        last_entries = np.abs(u[-1, :wanted])
        steady = len(right) >= wanted and (beta * last_entries <= NO_CHANGE * sizes[0]).all()
        if steady or len(right) == dims or (small**2).sum() >= (1 - NO_VARIANCE) * total:
            break
        if beta <= NO_CHANGE * np.sqrt(total):  # nothing new lies that way: go on in another direction
            beta, rest = 0.0, _orthogonal(random.normal(size=dims), right)
        above.append(beta)
        v = rest / np.linalg.norm(rest)
    keep = np.flatnonzero(sizes[:wanted] ** 2 > NO_VARIANCE * total)
    return sizes[keep], np.stack(right, axis=1) @ directions[keep].T


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of every usable
    row of ``vectors`` (vec_id, embedding) and each of its first components."""
    vectors = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    dims = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 0)
    blocks = checkpointed(vector_blocks(vectors, dims), "whitening-blocks")
    centre = _centre(blocks, dims)
    total = float(_totals(blocks, dims, lambda x: np.array([(centre.centred(x) ** 2).sum()])).sum()) if centre.n else 0.0
    if total > 0:

        def multiply(w: np.ndarray) -> np.ndarray:
            def products(x: np.ndarray) -> np.ndarray:
                rows = centre.centred(x)
                return rows.T @ (rows @ w)

            return _totals(blocks, dims, products)

        sizes, directions = main_directions(multiply, dims, total, components)
    else:
        sizes, directions = np.zeros(0), np.zeros((dims, 0))
    k, n = len(sizes), centre.n
    scaled = directions / (sizes / np.sqrt(n)) if k else directions

    def moments(x: np.ndarray) -> np.ndarray:
        z = centre.centred(x) @ scaled
        return np.concatenate((z.sum(axis=0), (z.T @ z).ravel()))

    error = 0.0
    if k:
        found = _totals(blocks, dims, moments)
        mean = found[:k] / n
        error = float(np.abs(found[k:].reshape(k, k) / n - np.outer(mean, mean) - np.eye(k)).max())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cells in zip(batch.column(0), batch.column(1)):
                x = np.frombuffer(cells.as_buffer(), np.int64).reshape(-1, dims)
                rows = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), pa.array(np.full(len(rows), n)),
                    pa.array(centre.squared_distances(x), pa.int64()).take(pa.array(rows)), pa.array((centre.centred(x) @ scaled).ravel()),
                    pa.array(np.tile(sizes**2 / total, len(x)) if k else np.zeros(0)), pa.array(np.full(len(rows), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(
        work, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in their eight main directions."""
    return whitened(read_table(spark, root, "embeddings"))
