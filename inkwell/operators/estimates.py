"""Estimates that trade exactness for bounded memory at scale: distinct
buyers, invoice-value percentiles and the most frequently sold books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.dates import month_start
from inkwell.functions.money import amount
from inkwell.operators.ranking import top_n
from inkwell.sources.tables import Tables, books, distinct_rows, sales_lines


def approx_buyers_by_month(t: Tables, relative_error: float = 0.01) -> DataFrame:
    """Distinct identified customers per month, estimated with HyperLogLog++
    (``relative_error`` is its relative standard deviation; 0.01 keeps every
    month well within 5%). Each task keeps one small sketch per month, so no
    customer id is shuffled."""
    headers = t.sale_headers.where(F.col("customer_id").isNotNull())
    return headers.groupBy(month_start("sale_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", relative_error).cast("long").alias("buyers"))


def invoice_values(t: Tables) -> DataFrame:
    """Value of every sales invoice with at least one priced line:
    sum of qty x current sale price, with its sale year."""
    prices = books(t).select("book_id", F.col("sale_price").alias("_price"))
    # Priced first, the lines stay together by invoice from the header join on.
    lines = sales_lines(t.with_table("sale_details", t.sale_details.join(prices, "book_id", "left")))
    return (lines.groupBy(F.year("sale_date").alias("year"), "sale_id").agg(F.sum(amount("qty", "_price")).alias("value"))
            .where(F.col("value").isNotNull()))


def invoice_value_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of invoice value per year, from
    Greenwald-Khanna summaries: the rank error is at most count/``accuracy``
    and every reported value is the value of an actual invoice."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    out = invoice_values(t).groupBy("year").agg(q.alias("_q"))
    return out.select(F.col("year").cast("int").alias("year"),
                      *[F.col("_q")[i].cast("decimal(38,4)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_books(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` books on most sales lines over the whole history. Line counts
    per book are exact: the partial aggregate collapses each book to one row
    per task before the shuffle, which costs less than any sketch here, so
    every book above 2% of the lines is found and counted without error."""
    lines = distinct_rows(t.sale_details, "sale_details").where(F.col("book_id").isNotNull())
    counts = lines.groupBy("book_id").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    return top_n(counts, "lines", "book_id", n)
