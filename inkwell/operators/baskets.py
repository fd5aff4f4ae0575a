"""Books bought together: frequent book sets and frequent pairs.

Sets of any size are mined with Spark's parallel FP-Growth over invoice baskets,
written once under the checkpoint folder for its passes. Pairs are counted
directly, which builds no larger sets.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.plans.workspace import checkpointed
from inkwell.sources.tables import Tables, sales_lines


def baskets(t: Tables, min_books: int = 2) -> DataFrame:
    """One row per invoice with at least ``min_books`` distinct non-NULL books:
    sale_id and the sorted array of its books."""
    lines = sales_lines(t).where(F.col("book_id").isNotNull())
    grouped = lines.groupBy("sale_id").agg(F.array_sort(F.collect_set("book_id")).alias("items"))
    return grouped.where(F.size("items") >= min_books)


def _mine(b: DataFrame, min_count: int, num_baskets: int) -> DataFrame:
    """Item sets contained in at least ``min_count`` of the ``num_baskets`` baskets.
    FP-Growth keeps sets with freq >= ceil(minSupport x count); a support half
    a basket below ``min_count`` makes that threshold exactly ``min_count``."""
    support = (min_count - 0.5) / num_baskets
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(b.select("items"))
    return model.freqItemsets


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def frequent_book_sets(t: Tables, min_share: float = 0.002) -> DataFrame:
    """Every set of two or more books contained in at least ``min_share`` of
    the baskets that hold two or more books."""
    b = checkpointed(baskets(t), "baskets")
    n = b.count()
    if n == 0:
        return _empty(t.spark, "books array<string>, baskets bigint")
    min_count = max(1, math.ceil(Decimal(str(min_share)) * n))
    sets = _mine(b, min_count, n).where(F.size("items") >= 2)
    out = sets.select(F.array_sort("items").alias("books"), F.col("freq").cast("long").alias("baskets"))
    return out


def book_pair_counts(t: Tables, min_invoices: int = 20) -> DataFrame:
    """Pairs of different books that appear together on at least
    ``min_invoices`` invoices, with book_a < book_b."""
    items = baskets(t).select("items")
    # Each book with those after it; the pairs are counted in their task before any shuffle.
    firsts = items.select("items", F.posexplode("items").alias("place", "book_a"))
    pairs = firsts.select("book_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("book_b"))
    return pairs.groupBy("book_a", "book_b").agg(F.count(F.lit(1)).alias("invoices")).where(F.col("invoices") >= int(min_invoices))
