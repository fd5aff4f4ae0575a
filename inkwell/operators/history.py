"""Reports over the whole history: per day, month, year, book, employee,
publisher, supplier and customer.

Line values are always aggregated per (group, book) before the catalog join
(see ``valuation``), and header-level counts are aggregated separately and
joined to the line aggregates on the (small) group keys, so no raw line is
ever joined to another large table more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.dates import DateLike, month_start, to_date_value
from inkwell.functions.money import amount
from inkwell.operators.ranking import top_n_per_group
from inkwell.operators.valuation import units_and_value
from inkwell.sources.tables import Tables, books, distinct_rows, purchase_lines, sales_lines


def _join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join two aggregates on group keys that may be NULL (NULL matches NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def monthly_book_units(t: Tables) -> DataFrame:
    """Units sold and revenue per book per calendar month; unknown books are
    included with NULL revenue."""
    lines = sales_lines(t).where(F.col("book_id").isNotNull()).withColumn("month", month_start("sale_date"))
    out = units_and_value(lines, t, ["book_id", "month"], "sale_price", value="revenue")
    return out.select("book_id", "month", "units", "revenue")


def top_books_each_month(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` best-selling books by units in every month, ranked 1..n
    (units descending NULL last, then book_id)."""
    lines = sales_lines(t).where(F.col("book_id").isNotNull()).withColumn("month", month_start("sale_date"))
    units = lines.groupBy("month", "book_id").agg(F.sum("qty").cast("long").alias("units"))
    ranked = top_n_per_group(units, ["month"], [F.desc_nulls_last("units"), F.asc("book_id")], n)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "book_id", "units")


def daily_sales_series(t: Tables) -> DataFrame:
    """Invoice count (lineless invoices included) and revenue for every day
    that has a sales invoice."""
    counts = t.sale_headers.groupBy("sale_date").agg(F.count("sale_id").cast("long").alias("invoice_count"))
    revenue = units_and_value(sales_lines(t), t, ["sale_date"], "sale_price", value="revenue")
    return _join_groups(counts, revenue.select("sale_date", "revenue"), ["sale_date"])


def yearly_summary(t: Tables) -> DataFrame:
    """Units purchased and sold, revenue and purchase cost for every year that
    has a sales or purchase header."""
    sold = units_and_value(sales_lines(t).withColumn("year", F.year("sale_date")), t, ["year"], "sale_price",
                           units="units_sold", value="revenue")
    bought = units_and_value(purchase_lines(t).withColumn("year", F.year("purchase_date")), t, ["year"],
                             "purchase_price", units="units_purchased", value="purchase_cost")
    years = (t.sale_headers.select(F.year("sale_date").alias("year"))
             .union(t.purchase_headers.select(F.year("purchase_date").alias("year")))
             .where(F.col("year").isNotNull()).distinct())
    out = years.join(sold, "year", "left").join(bought, "year", "left")
    return out.select("year", "units_purchased", "units_sold", "revenue", "purchase_cost")


def employee_monthly_revenue(t: Tables) -> DataFrame:
    """Distinct sales invoices (lineless included) and revenue per employee per
    month; a NULL employee_id is its own group."""
    headers = t.sale_headers.withColumn("month", month_start("sale_date"))
    counts = headers.groupBy("employee_id", "month").agg(
        F.count_distinct("sale_id").cast("long").alias("invoice_count"))
    lines = sales_lines(t, header_columns=("employee_id",)).withColumn("month", month_start("sale_date"))
    revenue = units_and_value(lines, t, ["employee_id", "month"], "sale_price", value="revenue")
    return _join_groups(counts, revenue.select("employee_id", "month", "revenue"), ["employee_id", "month"])


def top_employees_each_year(t: Tables, n: int = 4) -> DataFrame:
    """The ``n`` employees with most sales revenue in every year, ranked, with
    their names (NULL for an id missing from staff)."""
    lines = (sales_lines(t, header_columns=("employee_id",)).where(F.col("employee_id").isNotNull())
             .withColumn("year", F.year("sale_date")))
    revenue = units_and_value(lines, t, ["year", "employee_id"], "sale_price", value="revenue")
    ranked = top_n_per_group(revenue, ["year"], [F.desc_nulls_last("revenue"), F.asc("employee_id")], n)
    names = t.staff.select("employee_id", "employee_name")
    return ranked.join(names, "employee_id", "left").select(
        "year", F.col("rank").cast("int").alias("rank"), "employee_id", "employee_name", "revenue")


def publisher_yearly_revenue(t: Tables) -> DataFrame:
    """Units sold and revenue per publisher per year; lines of unknown books or
    books without a publisher go to publisher NULL."""
    lines = sales_lines(t).withColumn("year", F.year("sale_date"))
    per_book = lines.groupBy("year", "book_id").agg(F.sum("qty").alias("_units"))
    catalog = books(t).select("book_id", "publisher_id", "sale_price")
    priced = per_book.join(catalog, "book_id", "left")
    out = priced.groupBy("publisher_id", "year").agg(
        F.sum("_units").cast("long").alias("units"),
        F.sum(amount("_units", "sale_price")).alias("revenue"),
    )
    names = t.publisher_list.select("publisher_id", "publisher_name")
    return out.join(names, "publisher_id", "left").select("publisher_id", "publisher_name", "year", "units",
                                                          "revenue")


def book_stock_ledger(t: Tables) -> DataFrame:
    """Every catalog book with its current stock, all-time units bought and
    sold (NULL qty as 0, 0 without lines) and last sale date."""
    sold = sales_lines(t).groupBy("book_id").agg(
        F.sum(F.coalesce("qty", F.lit(0))).cast("long").alias("units_sold"),
        F.max("sale_date").alias("last_sale_date"))
    bought = purchase_lines(t).groupBy("book_id").agg(
        F.sum(F.coalesce("qty", F.lit(0))).cast("long").alias("units_purchased"))
    out = books(t).select("book_id", "stock_qty").join(bought, "book_id", "left").join(sold, "book_id", "left")
    return out.select("book_id", "stock_qty",
                      F.coalesce("units_purchased", F.lit(0)).cast("long").alias("units_purchased"),
                      F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
                      "last_sale_date")


def supplier_monthly_purchases(t: Tables) -> DataFrame:
    """Purchase invoices (lineless included), units and cost per supplier per
    month; a NULL supplier_id is its own group."""
    headers = t.purchase_headers.withColumn("month", month_start("purchase_date"))
    counts = headers.groupBy("supplier_id", "month").agg(
        F.count_distinct("purchase_id").cast("long").alias("invoice_count"))
    lines = purchase_lines(t, header_columns=("supplier_id",)).withColumn("month", month_start("purchase_date"))
    values = units_and_value(lines, t, ["supplier_id", "month"], "purchase_price", value="purchase_cost")
    return _join_groups(counts, values, ["supplier_id", "month"]).select(
        "supplier_id", "month", "invoice_count", "units", "purchase_cost")


def birthday_calendar(t: Tables) -> DataFrame:
    """Number of customer accounts per birthday (month and day, any year)."""
    born = t.customer_accounts.where(F.col("birth_date").isNotNull())
    return born.groupBy(F.month("birth_date").alias("birth_month"),
                        F.dayofmonth("birth_date").alias("birth_day")).agg(
        F.count(F.lit(1)).cast("long").alias("customers"))


def inactive_customers(t: Tables, as_of: DateLike, days: int = 365) -> DataFrame:
    """Customer accounts with no sales invoice dated in the ``days`` days before
    ``as_of`` (``as_of`` excluded), with their last sale date before ``as_of``."""
    end = to_date_value(as_of)
    start = end - dt.timedelta(days=days)
    before = t.sale_headers.where((F.col("sale_date") < F.lit(end)) & F.col("customer_id").isNotNull())
    last = before.groupBy("customer_id").agg(F.max("sale_date").alias("last_sale_date"))
    active = before.where(F.col("sale_date") >= F.lit(start)).select("customer_id")
    accounts = t.customer_accounts.select("customer_id").join(active, "customer_id", "left_anti")
    return accounts.join(last, "customer_id", "left")


def late_entered_invoices(t: Tables, days: int = 7) -> DataFrame:
    """Sales invoices entered at or after the start of sale_date + ``days``,
    with the delay in whole days."""
    h = t.sale_headers
    due = F.date_add("sale_date", int(days)).cast("timestamp_ntz")
    return h.where(F.col("created_at") >= due).select(
        "sale_id", "sale_date", "created_at",
        F.datediff(F.to_date("created_at"), F.col("sale_date")).cast("int").alias("delay_days"))


def book_returns_by_month(t: Tables) -> DataFrame:
    """Returns per book per calendar month of the sale date: the number of
    distinct lines with a negative qty (a return) on existing invoices, and
    the units they give back. The qty filter runs on the raw lines before the
    join, which is safe because repeated lines are exact copies."""
    returned = t.sale_details.where((F.col("qty") < 0) & F.col("book_id").isNotNull())
    lines = sales_lines(t.with_table("sale_details", returned))
    return lines.groupBy("book_id", month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("return_lines"),
        (-F.sum("qty")).cast("long").alias("units_returned"))


def supplier_entry_delays(t: Tables, days: int = 7) -> DataFrame:
    """Per supplier and month of the purchase date: purchase invoices, those
    entered at or after the start of purchase_date + ``days``, and the mean
    and largest delay between purchase date and entry date in whole days."""
    h = distinct_rows(t.purchase_headers, "purchase_headers").where(F.col("supplier_id").isNotNull())
    delay = F.datediff(F.to_date("created_at"), F.col("purchase_date"))
    due = F.date_add("purchase_date", int(days)).cast("timestamp_ntz")
    return h.groupBy("supplier_id", month_start("purchase_date").alias("month")).agg(
        F.count("purchase_id").cast("long").alias("invoices"),
        F.sum(F.when(F.col("created_at") >= due, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("late_invoices"),
        F.avg(delay).alias("mean_delay_days"),
        F.max(delay).cast("int").alias("max_delay_days"))


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Customers who buy in each month after the month of their first purchase."""
    months = t.sale_headers.where("customer_id IS NOT NULL AND sale_date IS NOT NULL").groupBy("customer_id").agg(
        F.collect_set(month_start("sale_date")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    return counts.withColumn("cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month")))
