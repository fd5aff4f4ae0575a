"""Units and money over invoice lines, valued at the books' current prices.

Every amount in the reports is ``qty x price`` of the line's book. Because the
price is a property of the book, the sum over lines equals the sum over books
of ``price x (units of that book)``. The lines are therefore aggregated per
(group, book) first: the partial aggregate runs map-side, so a best-selling
book that sits on a tenth of all lines is collapsed to one row per task before
any shuffle, and only those per-book sums are joined to the catalog. The join
never sees the skewed raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.money import amount
from inkwell.sources.tables import Tables, books


def units_and_value(lines: DataFrame, t: Tables, keys: Sequence[str], price: str,
                    units: str = "units", value: str = "amount") -> DataFrame:
    """Per group of ``keys``: ``units`` = sum of qty (NULL qty skipped, NULL
    when nothing is summed) and ``value`` = sum of qty x the book's ``price``,
    where a line with NULL qty, NULL or unknown book, or NULL price adds
    nothing (NULL when nothing is added). With no keys, one row always."""
    group = [*keys, "book_id"] if "book_id" not in keys else list(keys)
    per_book = lines.groupBy(*group).agg(F.sum("qty").alias("_units"))
    prices = books(t).select("book_id", F.col(price).alias("_price"))
    priced = per_book.join(prices, "book_id", "left")
    return priced.groupBy(*keys).agg(
        F.sum("_units").cast("long").alias(units),
        F.sum(amount("_units", "_price")).alias(value),
    )


def sold_book_ids(t: Tables, header_filter=None) -> DataFrame:
    """Distinct non-NULL book_ids on sales lines that have a header, optionally
    restricted to headers passing ``header_filter``. Existence needs no line
    deduplication, only the header check."""
    headers = t.sale_headers
    if header_filter is not None:
        headers = headers.where(header_filter)
    return (t.sale_details.where(F.col("book_id").isNotNull())
            .join(headers.select("sale_id"), "sale_id", "left_semi")
            .select("book_id").distinct())
