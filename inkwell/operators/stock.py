"""Stock levels over time and the prices that were in force on a given day.

Movements are summed per book and day before anything is joined to them or
ordered: a best-selling book then has one row per day, however many lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.dates import DateLike, to_date_value
from inkwell.functions.money import amount, zero_if_null
from inkwell.sources.schemas import TOTAL_MONEY
from inkwell.sources.tables import Tables, books, distinct_rows, purchase_lines, sales_lines


def with_price_on(rows: DataFrame, t: Tables, day: str, price: str) -> DataFrame:
    """``rows`` (with book_id) plus ``price``: that of the book's latest entry
    in the price history on or before ``day``, NULL without such an entry."""
    entries = distinct_rows(t.book_price_history, "book_price_history").select(
        F.col("book_id").alias("_book"), F.col("valid_from").alias("_from"), price,
        F.lead("valid_from").over(Window.partitionBy("book_id").orderBy("valid_from")).alias("_until"))
    holds = (F.col("book_id") == F.col("_book")) & (F.col("_from") <= F.col(day)) & (
        F.col("_until").isNull() | (F.col(day) < F.col("_until")))
    return rows.join(entries, holds, "left").drop("_book", "_from", "_until")


def revenue_at_sale_date_prices(t: Tables) -> DataFrame:
    """Revenue per year at the price in force on each sale date, and the lines without one."""
    sold = sales_lines(t).groupBy("book_id", "sale_date").agg(F.sum("qty").alias("units"), F.count(F.lit(1)).alias("lines"))
    sums = with_price_on(sold, t, "sale_date", "sale_price").groupBy(F.year("sale_date").alias("year")).agg(
        F.sum(amount("units", "sale_price")).cast(TOTAL_MONEY).alias("revenue"),
        F.sum(F.when(F.col("sale_price").isNull(), F.col("lines")).otherwise(0)).alias("unpriced_lines"))
    years = t.sale_headers.select(F.year("sale_date").alias("year")).distinct()
    return years.join(sums, "year", "left").select("year", "revenue", zero_if_null("unpriced_lines").alias("unpriced_lines"))


def book_stock_cover(t: Tables, as_of: DateLike, window: int = 90, warning: int = 30) -> DataFrame:
    """Days that each book's stock lasts at the rate of the last ``window`` days."""
    end = to_date_value(as_of)
    recent = (F.col("sale_date") >= F.lit(end - dt.timedelta(days=window))) & (F.col("sale_date") < F.lit(end))
    sold = sales_lines(t, recent).groupBy("book_id").agg(F.sum("qty").alias("recent_units"))
    units, stock = F.col("recent_units"), F.greatest("stock_qty", F.lit(0)).cast("long")
    known = F.col("stock_qty").isNotNull() & (units > 0)
    return (
        books(t).select("book_id", "stock_qty").join(sold, "book_id", "left")
        .withColumn("recent_units", zero_if_null("recent_units"))
        .select("book_id", "stock_qty", "recent_units", F.when(known, stock * window / units).alias("cover_days"),
                (known & (stock * window < units * warning)).alias("runs_out_soon"))
    )


def reorder_report(t: Tables, as_of: DateLike, window: int = 90, warning: int = 30) -> DataFrame:
    """What to buy of the books about to run out, and from whom: the supplier of the latest purchase."""
    short = book_stock_cover(t, as_of, window, warning).where("runs_out_soon").select(
        "book_id", (F.col("recent_units") - F.greatest("stock_qty", F.lit(0))).alias("order_qty"))
    headers = t.purchase_headers.where(F.col("supplier_id").isNotNull()).select("purchase_id", "purchase_date", "supplier_id")
    last = t.purchase_details.select("purchase_id", "book_id").join(headers, "purchase_id").groupBy("book_id").agg(
        F.max_by("supplier_id", F.struct("purchase_date", "purchase_id")).alias("supplier_id"))
    return short.join(last, "book_id", "left").join(books(t).select("book_id", "purchase_price"), "book_id").select(
        "book_id", "supplier_id", "order_qty", amount("order_qty", "purchase_price").alias("order_cost"))


def stock_count_reconciliation(t: Tables) -> DataFrame:
    """Every stock take beside what the one before it and the movements since lead to expect."""
    moved = lambda lines, day, sign: lines.groupBy("book_id", F.col(day).alias("day")).agg((F.sum("qty") * sign).alias("moved"))
    counts = t.stock_counts.where(F.col("counted_qty").isNotNull())
    days = (
        moved(purchase_lines(t), "purchase_date", 1).unionByName(moved(sales_lines(t), "sale_date", -1))
        .unionByName(counts.select("book_id", F.col("counted_on").alias("day"), "counted_qty"), allowMissingColumns=True)
        .where(F.col("book_id").isNotNull())
        .groupBy("book_id", "day").agg(F.sum("moved").alias("moved"), F.max("counted_qty").alias("counted_qty"))
    )
    by_day = Window.partitionBy("book_id").orderBy("day")
    before = lambda column: F.lag(column).over(by_day)
    expected = before("counted_qty") + F.col("so_far") - before("so_far")
    return (
        days.withColumn("so_far", zero_if_null(F.sum("moved").over(by_day))).where(F.col("counted_qty").isNotNull())
        .select("book_id", F.col("day").alias("counted_on"), before("day").alias("previous_on"), expected.alias("expected_qty"), "counted_qty")
        .where(F.col("previous_on").isNotNull())
        .withColumn("difference", F.col("counted_qty") - F.col("expected_qty"))
    )


def stock_value_fifo(t: Tables) -> DataFrame:
    """Current stock at the prices paid for the units bought last."""
    stocked = books(t).where(F.col("stock_qty") > 0).select("book_id", "stock_qty")
    bought = purchase_lines(t).where(F.col("qty") > 0).groupBy("book_id", "purchase_date").agg(F.sum("qty").alias("units"))
    latest_first = Window.partitionBy("book_id").orderBy(F.desc("purchase_date"))
    later = F.sum("units").over(latest_first) - F.col("units")
    taken = (
        stocked.join(bought, "book_id").withColumn("later", later).where(F.col("later") < F.col("stock_qty"))
        .select("book_id", "purchase_date", F.least("units", F.col("stock_qty") - F.col("later")).alias("taken"))
    )
    value = with_price_on(taken, t, "purchase_date", "purchase_price").where(F.col("purchase_price").isNotNull()).groupBy("book_id").agg(
        F.sum("taken").alias("valued_units"), F.sum(amount("taken", "purchase_price")).cast(TOTAL_MONEY).alias("stock_value"))
    return stocked.join(value, "book_id", "left").select(
        "book_id", "stock_qty", zero_if_null("valued_units").alias("valued_units"), "stock_value")


def month_end_stock(t: Tables, first: DateLike, last: DateLike) -> DataFrame:
    """Stock of every book at the end of each month, back from the current one."""
    day = lambda value: F.lit(to_date_value(value))
    months = F.explode(F.sequence(day(first), day(last), F.expr("INTERVAL 1 MONTH")))
    grid = books(t).select("book_id", F.col("stock_qty").cast("long").alias("stock_qty"), months.alias("month"), F.lit(True).alias("asked"))
    moved = lambda lines, date, name: lines.groupBy("book_id", F.trunc(date, "month").alias("month")).agg(zero_if_null(F.sum("qty")).alias(name))
    rows = (
        grid.unionByName(moved(purchase_lines(t), "purchase_date", "units_purchased"), allowMissingColumns=True)
        .unionByName(moved(sales_lines(t), "sale_date", "units_sold"), allowMissingColumns=True)
        .repartition("book_id")  # serves the sums by month and the order of months, so rows are shuffled once
        .groupBy("book_id", "month").agg(
            zero_if_null(F.sum("units_purchased")).alias("units_purchased"), zero_if_null(F.sum("units_sold")).alias("units_sold"),
            F.max("stock_qty").alias("stock_qty"), F.max("asked").alias("asked"))
    )
    later = Window.partitionBy("book_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    gained = zero_if_null(F.sum(F.col("units_purchased") - F.col("units_sold")).over(later))
    return rows.withColumn("closing_stock", F.col("stock_qty") - gained).where("asked").select(
        "book_id", "month", "units_purchased", "units_sold", "closing_stock")


def price_change_effect(t: Tables, first: DateLike, as_of: DateLike, window: int = 90) -> DataFrame:
    """Units sold in the days before and after every change of a book's price."""
    by_date = Window.partitionBy("book_id").orderBy("valid_from")
    changes = (
        distinct_rows(t.book_price_history, "book_price_history")
        .select("book_id", "valid_from", F.lag("sale_price").over(by_date).alias("old_price"), F.col("sale_price").alias("new_price"))
        .where(F.col("old_price") != F.col("new_price"))
    )
    sold = sales_lines(t).groupBy("book_id", F.col("sale_date").alias("valid_from")).agg(F.sum("qty").alias("units"))
    rows = changes.unionByName(sold.where("book_id IS NOT NULL"), allowMissingColumns=True)
    by_day = Window.partitionBy("book_id").orderBy(F.unix_date("valid_from"))
    units = lambda start, end: zero_if_null(F.sum("units").over(by_day.rangeBetween(start, end)))
    begin, end = (to_date_value(first) + dt.timedelta(days=window), to_date_value(as_of) - dt.timedelta(days=window))
    return (
        rows.withColumns({"units_before": units(-window, -1), "units_after": units(0, window - 1)})
        .where(F.col("new_price").isNotNull() & F.col("valid_from").between(F.lit(begin), F.lit(end)))
        .select("book_id", "valid_from", "old_price", "new_price", "units_before", "units_after")
    )


def _pieces(sold: DataFrame, bought: DataFrame) -> DataFrame:
    """(book_id, sale_date, purchase_date, units): which units sold were bought when.

    Both inputs have the place of their units in a book's queue, counted backwards from the
    last one. Where either begins a new day, a piece begins; one pass in order of these
    places finds the pieces, however many days a book has."""
    starts = sold.unionByName(bought, allowMissingColumns=True).groupBy("book_id", "place").agg(
        F.max("sale_date").alias("sale_date"), F.max("purchase_date").alias("purchase_date"), F.max("sold_out").alias("sold_out"))
    queue = Window.partitionBy("book_id").orderBy("place")
    so_far = lambda name: F.last(name, ignorenulls=True).over(queue)
    return starts.select(
        "book_id", so_far("sale_date").alias("sale_date"), so_far("purchase_date").alias("purchase_date"),
        (F.lead("place").over(queue) - F.col("place")).alias("units"), so_far("sold_out").alias("sold_out")
    ).where("units > 0 AND sold_out IS NULL AND sale_date IS NOT NULL")


def gross_profit_fifo(t: Tables, opening: DateLike) -> DataFrame:
    """What each book's sold units fetched per year, minus what those very units had cost.
    Units for which no purchase is left count as bought on ``opening``."""
    latest = lambda day: Window.partitionBy("book_id").orderBy(F.desc(day))
    daily = lambda lines, day: (
        lines.where("book_id IS NOT NULL AND qty > 0").groupBy("book_id", day).agg(F.sum("qty").alias("units"))
        .withColumn("end", F.sum("units").over(latest(day))).withColumn("place", F.col("end") - F.col("units")))
    sold, bought = daily(sales_lines(t), "sale_date"), daily(purchase_lines(t), "purchase_date")
    in_stock = F.greatest(F.coalesce("stock_qty", F.lit(0)), F.lit(0))
    bought = bought.join(books(t).select("book_id", "stock_qty"), "book_id", "left").withColumns(
        {"end": F.col("end") - in_stock, "place": F.greatest(F.col("place") - in_stock, F.lit(0))}).where("end > 0")
    ends = sold.groupBy("book_id").agg(F.max("end").alias("place")).withColumn("sold_out", F.lit(True))
    used_up = sold.select("book_id", F.lit(0).cast("long").alias("end")).unionByName(bought.select("book_id", "end")).groupBy("book_id").agg(
        F.max("end").alias("place")).withColumn("purchase_date", F.lit(to_date_value(opening)))
    pieces = _pieces(
        sold.select("book_id", "place", "sale_date").unionByName(ends, allowMissingColumns=True),
        bought.select("book_id", "place", "purchase_date").unionByName(used_up))
    priced = with_price_on(with_price_on(pieces, t, "sale_date", "sale_price"), t, "purchase_date", "purchase_price")
    valued = F.col("sale_price").isNotNull() & F.col("purchase_price").isNotNull()
    total = lambda price: F.sum(F.when(valued, amount("units", price))).cast(TOTAL_MONEY)
    return (
        priced.groupBy("book_id", F.year("sale_date").alias("year")).agg(
            F.sum("units").alias("units_sold"), zero_if_null(F.sum(F.when(valued, F.col("units")))).alias("valued_units"),
            total("sale_price").alias("revenue"), total("purchase_price").alias("cost"))
        .withColumn("gross_profit", (F.col("revenue") - F.col("cost")).cast(TOTAL_MONEY))
    )
