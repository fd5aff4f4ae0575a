"""Frequent book sets agree with brute-force enumeration of every basket's subsets."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter
from decimal import Decimal

import pytest

from inkwell.operators import baskets as B
from inkwell.plans import jobs
from inkwell.sources.schemas import SCHEMAS
from inkwell.sources.tables import Tables
from tests.compare import duckdb_rows

BASKETS = """
SELECT d.sale_id, list(DISTINCT d.book_id) AS books
FROM (SELECT DISTINCT * FROM sale_details) d JOIN (SELECT DISTINCT sale_id FROM sale_headers) h USING (sale_id)
WHERE d.book_id IS NOT NULL GROUP BY d.sale_id
"""


def brute_force(baskets: list[set[str]], min_share: float) -> dict[tuple[str, ...], int]:
    """Level by level: every k-subset of every basket, over the books still
    in some frequent (k-1)-set, is counted; those whose (k-1)-subsets are all
    frequent and that reach the threshold form the next level."""
    multi = [sorted(b) for b in baskets if len(b) >= 2]
    need = max(1, math.ceil(Decimal(str(min_share)) * len(multi)))
    singles = Counter(book for b in multi for book in b)
    level = {(book,) for book, n in singles.items() if n >= need}
    found: dict[tuple[str, ...], int] = {}
    k = 2
    while level:
        alive = {book for s in level for book in s}
        counts: Counter = Counter()
        for b in multi:
            counts.update(c for c in itertools.combinations([x for x in b if x in alive], k)
                          if all(sub in level for sub in itertools.combinations(c, k - 1)))
        level = {c for c, n in counts.items() if n >= need}
        found.update({c: counts[c] for c in level})
        k += 1
    return found


def mined(df) -> dict[tuple[str, ...], int]:
    return {tuple(r.books): r.baskets for r in df.collect()}


def test_hand_built_baskets(spark):
    day = dt.date(2014, 5, 1)
    headers = spark.createDataFrame([(i, "E1", None, day, None, None) for i in range(1, 8)], SCHEMAS["sale_headers"])
    lines = spark.createDataFrame([
        (1, 1, "A", 1), (1, 2, "B", 1), (1, 3, "C", 1),
        (2, 1, "A", 1), (2, 2, "B", 2), (2, 2, "B", 2),      # exact repeat counts once
        (3, 1, "A", 1), (3, 2, "B", 1), (3, 3, "C", None),
        (4, 1, "A", 1), (4, 2, None, 1),                      # one known book: not a basket
        (5, 1, "C", 1), (5, 2, "C", 3),                       # same book twice: one book
        (6, 1, "B", 1), (6, 2, "C", 1),
        (9, 1, "A", 1), (9, 2, "B", 1),                       # no header: dropped
    ], SCHEMAS["sale_details"])
    t = Tables({"sale_headers": headers, "sale_details": lines})
    got = mined(B.frequent_book_sets(t, min_share=0.5))
    want = brute_force([{"A", "B", "C"}, {"A", "B"}, {"A", "B", "C"}, {"A"}, {"C"}, {"B", "C"}], 0.5)
    # four baskets hold two or more books, so a set needs two of them
    assert got == want == {("A", "B"): 3, ("B", "C"): 3, ("A", "C"): 2, ("A", "B", "C"): 2}


@pytest.mark.parametrize("scale,min_share", [("sf0.001", 0.002), ("odd", 0.002), ("sf0.01", 0.002)])
def test_matches_brute_force(spark, scale, min_share):
    from tests.conftest import data_dir
    root = f"{data_dir()}/{scale}"
    baskets = [set(books) for _, books in duckdb_rows(root, BASKETS)[1]]
    want = brute_force(baskets, min_share)
    assert mined(jobs.frequent_book_sets(spark, root, min_share=min_share)) == want
