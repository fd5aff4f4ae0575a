"""Whitened vectors against an eigendecomposition of the whole covariance."""

from __future__ import annotations

import random

import numpy as np

from inkwell.llm.whitening import OFFSET, SCALE, Centre, whitened

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def test_equals_the_eigenvectors_of_the_covariance(spark):
    pick = random.Random(6)
    spread = [0.1 * (i + 1) for i in range(20)]
    good = [(i, [3.0 + pick.gauss(0, s) for s in spread]) for i in range(400)]
    good += [(7, good[7][1]), (None, good[8][1]), (500, [9.0]), (501, [])]  # a repeated row, no id, short vectors
    bad = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [1.0] * 19 + [float("-inf")])]
    df = spark.createDataFrame([(*r, 1, "own") for r in good + bad], SCHEMA).repartition(4)
    found = whitened(df, 8).collect()

    vectors = np.array([np.pad(np.float32(v), (0, 20 - len(v))) for _, v in good], float)
    x = np.floor(vectors * SCALE).astype(np.int64) + OFFSET
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    sizes, directions = np.linalg.eigh(centred.T @ centred / n)
    sizes, directions = sizes[::-1], directions[:, ::-1]
    scores = centred @ directions[:, :8] / np.sqrt(sizes[:8])
    away = ((n * x - sums) ** 2).sum(axis=1)

    assert len(found) == 8 * n
    for k in range(8):
        mine = sorted(((r.vec_id is None, r.vec_id or 0, r.deviation), r.whitened) for r in found if r.component == k + 1)
        theirs = sorted(((i is None, i or 0, int(d)), s) for (i, _), d, s in zip(good, away, scores[:, k]))
        assert [key for key, _ in mine] == [key for key, _ in theirs]
        a, b = np.array([s for _, s in mine]), np.array([s for _, s in theirs])
        assert min(np.abs(a - b).max(), np.abs(a + b).max()) < 1e-8
    assert all(abs(r.explained / (sizes[r.component - 1] / sizes.sum()) - 1) < 1e-9 and r.identity_error < 1e-9 and r.n == n for r in found)


def test_few_equal_or_no_vectors(spark):
    frame = lambda rows: spark.createDataFrame([(*r, 1, "own") for r in rows], SCHEMA)
    assert whitened(frame([])).collect() == []
    assert whitened(frame([(1, [1.0, 2.0])] * 5)).collect() == []
    corners = [(i, [float(i & 1), float(i >> 1 & 1), float(i >> 2 & 1), 5.0]) for i in range(8)]  # three equal deviations
    found = whitened(frame(corners)).collect()
    assert {r.component for r in found} == {1, 2, 3} and max(r.identity_error for r in found) < 1e-9


def test_sums_beyond_64_bits_stay_exact():
    x = np.array([[1 << 61, 3], [5, 1 << 61]])
    centre = Centre(2, (int(x[0, 0]) + 5, int(x[1, 1]) + 3))
    assert centre.scaled_deviations(x).tolist() == [[(1 << 61) - 5, 3 - (1 << 61)], [5 - (1 << 61), (1 << 61) - 3]]
    assert centre.squared_distances(x) == [None, None]
