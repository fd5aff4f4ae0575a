"""Parameterised reports on sales, purchases, stock, staff and customers.

Each report is a lazy DataFrame. One-row reports combine independent
aggregates as scalar subqueries of a one-row frame: every aggregate runs as its
own distributed partial/final aggregation, and nothing is collected to the
driver or cross-joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.dates import DateLike, birth_matches, date_lit, in_period, to_date_value
from inkwell.functions.money import value_text
from inkwell.operators.ranking import top_n
from inkwell.operators.valuation import sold_book_ids, units_and_value
from inkwell.sources.tables import Tables, books, purchase_lines, sales_lines


def one_row(t: Tables, **columns: Column) -> DataFrame:
    """A one-row DataFrame whose columns are the given scalar expressions."""
    return t.spark.range(1).select(*[c.alias(name) for name, c in columns.items()])


# --- books sold -------------------------------------------------------------------------------

def books_sold_in_month(t: Tables, year: int | str, month: int | str) -> DataFrame:
    """The catalog row of the book of every sales line dated in the month, so a
    book sold on k lines appears k times. Lines with a NULL or unknown book
    give nothing."""
    lines = sales_lines(t, in_period("sale_date", year, month)).select("book_id")
    catalog = books(t)
    return lines.join(catalog, "book_id").select(*catalog.columns)


def distinct_books_sold_in_month(t: Tables, year: int | str, month: int | str) -> DataFrame:
    """Each catalog book sold at least once in the month, once."""
    sold = sold_book_ids(t, in_period("sale_date", year, month))
    return books(t).join(sold, "book_id", "left_semi")


# --- stock flow -------------------------------------------------------------------------------

def _year_units(t: Tables, year: int | str) -> tuple[Column, Column, Column]:
    purchased = purchase_lines(t, in_period("purchase_date", year)).agg(F.sum("qty").cast("long")).scalar()
    sold = sales_lines(t, in_period("sale_date", year)).agg(F.sum("qty").cast("long")).scalar()
    stock = books(t).agg(F.sum("stock_qty").cast("long")).scalar()
    return purchased, sold, stock


def yearly_stock_flow(t: Tables, year: int | str) -> DataFrame:
    """Units bought and sold in the year, and current stock plus bought minus
    sold. Current stock is used whatever the year; any NULL operand gives a
    NULL stock."""
    purchased, sold, stock = _year_units(t, year)
    return one_row(t, units_purchased=purchased, units_sold=sold, units_in_stock=stock + purchased - sold)


def yearly_stock_after_sales(t: Tables, year: int | str) -> DataFrame:
    """As ``yearly_stock_flow``, but stock is current stock minus units sold."""
    purchased, sold, stock = _year_units(t, year)
    return one_row(t, units_purchased=purchased, units_sold=sold, units_in_stock=stock - sold)


# --- birthdays --------------------------------------------------------------------------------

def born_on(df: DataFrame, day: DateLike, match: str = "date") -> DataFrame:
    """Rows whose birth_date equals ``day`` (``match="date"``) or shares its
    month and day (``match="anniversary"``). NULL birth dates never match."""
    return df.where(birth_matches("birth_date", day, match))


def employees_born_on(t: Tables, day: DateLike, match: str = "date") -> DataFrame:
    return born_on(t.staff, day, match)


def customers_born_on(t: Tables, day: DateLike, match: str = "date") -> DataFrame:
    return born_on(t.customer_accounts, day, match)


# --- single-figure reports --------------------------------------------------------------------

def book_units_sold(t: Tables, book_id: str, year: int | str) -> DataFrame:
    """Units of one book sold in the year; one row, NULL when it had no sale."""
    lines = sales_lines(t, in_period("sale_date", year)).where(F.col("book_id") == F.lit(book_id))
    return lines.agg(F.sum("qty").cast("long").alias("units_sold"))


def daily_sales_summary(t: Tables, day: DateLike) -> DataFrame:
    """Invoices dated ``day`` (lineless ones included; 0 if none) and their
    revenue at current sale prices (NULL when nothing is added)."""
    on_day = F.col("sale_date") == date_lit(day)
    invoices = t.sale_headers.where(on_day).agg(F.count("sale_id").cast("long")).scalar()
    revenue = units_and_value(sales_lines(t, on_day), t, [], "sale_price").select("amount").scalar()
    return one_row(t, invoice_count=invoices, revenue=revenue)


def supplier_purchase_summary(t: Tables, supplier_id: str) -> DataFrame:
    """All-time units, purchase cost and distinct titles bought from one
    supplier. Units count lines of unknown books too; cost skips them."""
    lines = purchase_lines(t, F.col("supplier_id") == F.lit(supplier_id), ("supplier_id",))
    per_book = units_and_value(lines, t, ["book_id"], "purchase_price")
    return per_book.agg(
        F.sum("units").cast("long").alias("units_purchased"),
        F.sum("amount").alias("purchase_cost"),
        F.count("book_id").cast("long").alias("title_count"),
    )


def yearly_revenue_and_cost(t: Tables, year: int | str) -> DataFrame:
    """The year's sales revenue and purchase cost at current prices."""
    revenue = units_and_value(sales_lines(t, in_period("sale_date", year)), t, [], "sale_price")
    cost = units_and_value(purchase_lines(t, in_period("purchase_date", year)), t, [], "purchase_price")
    return one_row(t, revenue=revenue.select("amount").scalar(), purchase_cost=cost.select("amount").scalar())


def yearly_purchase_cost(t: Tables, year: int | str) -> DataFrame:
    """The year's purchase cost at current purchase prices; one row."""
    cost = units_and_value(purchase_lines(t, in_period("purchase_date", year)), t, [], "purchase_price")
    return cost.select(F.col("amount").alias("purchase_cost"))


def publisher_stock(t: Tables, publisher_id: str) -> DataFrame:
    """A publisher's total stock, the stock of its never-sold titles, and their
    difference (NULL when the publisher has no never-sold title). Only books
    of a publisher listed in publisher_list count."""
    listed = t.publisher_list.where(F.col("publisher_id") == F.lit(publisher_id)).select("publisher_id")
    own = books(t).where(F.col("publisher_id") == F.lit(publisher_id)).join(listed, "publisher_id", "left_semi")
    sold = sold_book_ids(t).withColumn("_sold", F.lit(True))
    flagged = own.select("book_id", "stock_qty").join(sold, "book_id", "left")
    sums = flagged.agg(
        F.sum("stock_qty").cast("long").alias("total_stock"),
        F.sum(F.when(F.col("_sold").isNull(), F.col("stock_qty"))).cast("long").alias("never_sold_stock"),
    )
    return sums.withColumn("units_in_stock", F.col("total_stock") - F.col("never_sold_stock"))


# --- best sellers -----------------------------------------------------------------------------

def best_selling_books(t: Tables, year: int | str, month: int | str, n: int = 10) -> DataFrame:
    """Catalog rows of the ``n`` books with most units sold in the month, ties
    broken by book_id. A winner missing from the catalog uses its slot and
    gives no row. No order is promised."""
    lines = sales_lines(t, in_period("sale_date", year, month)).where(F.col("book_id").isNotNull())
    units = lines.groupBy("book_id").agg(F.sum("qty").alias("units"))
    winners = top_n(units, "units", "book_id", n).select("book_id")
    # At most n rows, so broadcasting them is bounded by the parameter.
    return books(t).join(F.broadcast(winners), "book_id", "left_semi")


def top_employees_by_revenue(t: Tables, year: int | str, n: int) -> DataFrame:
    """Staff rows of the ``n`` employees with most sales revenue in the year.
    A NULL or unknown employee group uses a slot and gives no row."""
    lines = sales_lines(t, in_period("sale_date", year), ("employee_id",))
    revenue = units_and_value(lines, t, ["employee_id"], "sale_price", value="revenue")
    winners = top_n(revenue, "revenue", "employee_id", n).select("employee_id")
    return t.staff.join(F.broadcast(winners), "employee_id", "left_semi")


# --- stale stock ------------------------------------------------------------------------------

def stale_cutoff(as_of: DateLike | None, years: int) -> Column:
    """1 January of year(as_of) - years + 1; ``as_of`` defaults to today."""
    if as_of is None:
        return F.make_date(F.year(F.current_date()) - F.lit(years - 1), F.lit(1), F.lit(1))
    return F.lit(dt.date(to_date_value(as_of).year - years + 1, 1, 1))


def stale_books(t: Tables, as_of: DateLike | None = None, years: int = 2) -> DataFrame:
    """Catalog books with no sale dated on or after 1 January of
    year(as_of) - years + 1, never-sold books included. Lines with a NULL
    book_id are ignored."""
    recent = sold_book_ids(t, F.col("sale_date") >= stale_cutoff(as_of, years))
    return books(t).join(recent, "book_id", "left_anti")


def stale_books_strict(t: Tables, as_of: DateLike | None = None, years: int = 2) -> DataFrame:
    """``stale_books`` under NOT IN semantics: one recent line with a NULL
    book_id empties the result. The NULL check is a scalar subquery and the
    exclusion an ordinary anti join, so the recent ids never have to be
    broadcast as a null-aware anti join would require."""
    recent_filter = F.col("sale_date") >= stale_cutoff(as_of, years)
    headers = t.sale_headers.where(recent_filter).select("sale_id")
    null_seen = (t.sale_details.where(F.col("book_id").isNull()).join(headers, "sale_id", "left_semi")
                 .agg(F.count(F.lit(1)) > 0).scalar())
    return books(t).join(sold_book_ids(t, recent_filter), "book_id", "left_anti").where(~null_seen)


def stale_books_by_publisher(t: Tables, as_of: DateLike | None = None, years: int = 2) -> DataFrame:
    """Number of stale books and their stock per publisher (NULL publisher included)."""
    return stale_books(t, as_of, years).groupBy("publisher_id").agg(
        F.count_distinct("book_id").cast("long").alias("stale_books"),
        F.sum("stock_qty").cast("long").alias("stale_stock"),
    )


# --- labelled output --------------------------------------------------------------------------

def labelled_lines(report: str, df: DataFrame) -> DataFrame:
    """One (report, metric, value_text) row per column of a one-row report, with
    NULL, zero and negative values shown as '0' and money with two decimals."""
    fields = df.schema.fields
    texts = df.select(*[value_text(f.name, f.dataType).alias(f.name) for f in fields])
    long = texts.unpivot([], [f.name for f in fields], "metric", "value_text")
    return long.select(F.lit(report).alias("report"), "metric", "value_text")


def labelled_report_lines(reports: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in reports.items():
        part = labelled_lines(name, df)
        out = part if out is None else out.unionByName(part)
    return out


__all__ = [
    "best_selling_books", "book_units_sold", "books_sold_in_month", "born_on", "customers_born_on",
    "daily_sales_summary", "distinct_books_sold_in_month", "employees_born_on", "labelled_lines",
    "labelled_report_lines", "one_row", "publisher_stock", "stale_books", "stale_books_by_publisher",
    "stale_books_strict", "supplier_purchase_summary", "top_employees_by_revenue", "yearly_purchase_cost",
    "yearly_revenue_and_cost", "yearly_stock_after_sales", "yearly_stock_flow",
]

