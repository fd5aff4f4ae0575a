"""Named jobs: each reads the tables under a folder and returns its result.

Every job takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per table, plus keyword parameters whose defaults are the
standard run of the report (May 2014, the year 2014, and so on). Jobs whose
purpose is to produce the next snapshot of a table write it to a new folder
under the session's shared checkpoint folder and return the written data.
"""

from __future__ import annotations

import datetime as dt
import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.dates import date_lit
from inkwell.operators import baskets as B
from inkwell.operators import estimates as E
from inkwell.operators import facts as FA
from inkwell.operators import history as H
from inkwell.operators import maintenance as M
from inkwell.operators import models as MO
from inkwell.operators import mutations as MU
from inkwell.operators import quality as Q
from inkwell.operators import reports as R
from inkwell.operators import stock as ST
from inkwell.operators import versions as V
from inkwell.plans import nightly as N
from inkwell.plans import sql_functions as SQL
from inkwell.plans.workspace import checkpointed, run_folder
from inkwell.sources.schemas import DERIVED_COLUMNS, FEEDS, KEYS, SCHEMAS
from inkwell.sources.snapshots import SnapshotStore, write_by_month, write_new
from inkwell.sources.tables import Tables, distinct_rows, read_table, table_path
from inkwell.streaming import jobs as S

# --- standard parameters ---------------------------------------------------------------------
REPORT_YEAR = 2014
REPORT_MONTH = 5
REPORT_DAY = dt.date(2014, 8, 11)
STAFF_BIRTH_DATE = dt.date(1990, 9, 11)
CUSTOMER_BIRTH_DATE = dt.date(2001, 5, 17)
HOT_BOOK = "BK000000007"
SUPPLIER = "NCC0000001"
PUBLISHER = "PUB-009"
CUSTOMER = 8400000000001
AS_OF = dt.date(2016, 7, 1)
FIRST_DAY = dt.date(2011, 1, 1)
FORGET_BEFORE = dt.date(2013, 7, 1)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables.load(spark, root)


# --- reports -----------------------------------------------------------------------------------

def books_sold_in_month(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                        month: int = REPORT_MONTH) -> DataFrame:
    return R.books_sold_in_month(_t(spark, root), year, month)


def distinct_books_sold_in_month(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                                 month: int = REPORT_MONTH) -> DataFrame:
    return R.distinct_books_sold_in_month(_t(spark, root), year, month)


def yearly_stock_flow(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return R.yearly_stock_flow(_t(spark, root), year)


def yearly_stock_after_sales(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return R.yearly_stock_after_sales(_t(spark, root), year)


def employees_born_on(spark: SparkSession, root: str, day: dt.date | str = STAFF_BIRTH_DATE) -> DataFrame:
    return R.employees_born_on(_t(spark, root), day)


def employees_with_birthday(spark: SparkSession, root: str,
                            day: dt.date | str = STAFF_BIRTH_DATE) -> DataFrame:
    return R.employees_born_on(_t(spark, root), day, match="anniversary")


def customers_born_on(spark: SparkSession, root: str, day: dt.date | str = CUSTOMER_BIRTH_DATE) -> DataFrame:
    return R.customers_born_on(_t(spark, root), day)


def customers_with_birthday(spark: SparkSession, root: str,
                            day: dt.date | str = CUSTOMER_BIRTH_DATE) -> DataFrame:
    return R.customers_born_on(_t(spark, root), day, match="anniversary")


def book_units_sold(spark: SparkSession, root: str, book_id: str = HOT_BOOK,
                    year: int = REPORT_YEAR) -> DataFrame:
    return R.book_units_sold(_t(spark, root), book_id, year)


def daily_sales_summary(spark: SparkSession, root: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    return R.daily_sales_summary(_t(spark, root), day)


def supplier_purchase_summary(spark: SparkSession, root: str, supplier_id: str = SUPPLIER) -> DataFrame:
    return R.supplier_purchase_summary(_t(spark, root), supplier_id)


def yearly_revenue_and_cost(spark: SparkSession, root: str, year: int | str = REPORT_YEAR) -> DataFrame:
    return R.yearly_revenue_and_cost(_t(spark, root), year)


def publisher_stock(spark: SparkSession, root: str, publisher_id: str = PUBLISHER) -> DataFrame:
    return R.publisher_stock(_t(spark, root), publisher_id)


def yearly_purchase_cost(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return R.yearly_purchase_cost(_t(spark, root), year)


def best_selling_books(spark: SparkSession, root: str, year: int = REPORT_YEAR, month: int = REPORT_MONTH,
                       n: int = 10) -> DataFrame:
    return R.best_selling_books(_t(spark, root), year, month, n)


def top_employees_by_revenue(spark: SparkSession, root: str, n: int = 4, year: int = REPORT_YEAR) -> DataFrame:
    return R.top_employees_by_revenue(_t(spark, root), year, n)


def stale_books(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF, years: int = 2) -> DataFrame:
    return R.stale_books(_t(spark, root), as_of, years)


def stale_books_strict(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF, years: int = 2) -> DataFrame:
    return R.stale_books_strict(_t(spark, root), as_of, years)


def stale_books_by_publisher(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF,
                             years: int = 2) -> DataFrame:
    return R.stale_books_by_publisher(_t(spark, root), as_of, years)


def labelled_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The standard one-row reports rendered as labelled text lines."""
    t = _t(spark, root)
    return R.labelled_report_lines({
        "daily_sales_summary": R.daily_sales_summary(t, REPORT_DAY),
        "supplier_purchase_summary": R.supplier_purchase_summary(t, SUPPLIER),
        "yearly_revenue_and_cost": R.yearly_revenue_and_cost(t, REPORT_YEAR),
        "publisher_stock": R.publisher_stock(t, PUBLISHER),
        "yearly_stock_after_sales": R.yearly_stock_after_sales(t, REPORT_YEAR),
    })


# --- history -----------------------------------------------------------------------------------

def monthly_book_units(spark: SparkSession, root: str) -> DataFrame:
    return H.monthly_book_units(_t(spark, root))


def top_books_each_month(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return H.top_books_each_month(_t(spark, root), n)


def daily_sales_series(spark: SparkSession, root: str) -> DataFrame:
    return H.daily_sales_series(_t(spark, root))


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    return H.yearly_summary(_t(spark, root))


def employee_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return H.employee_monthly_revenue(_t(spark, root))


def top_employees_each_year(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    return H.top_employees_each_year(_t(spark, root), n)


def publisher_yearly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return H.publisher_yearly_revenue(_t(spark, root))


def book_stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    return H.book_stock_ledger(_t(spark, root))


def supplier_monthly_purchases(spark: SparkSession, root: str) -> DataFrame:
    return H.supplier_monthly_purchases(_t(spark, root))


def birthday_calendar(spark: SparkSession, root: str) -> DataFrame:
    return H.birthday_calendar(_t(spark, root))


def inactive_customers(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return H.inactive_customers(_t(spark, root), as_of)


def late_entered_invoices(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return H.late_entered_invoices(_t(spark, root), days)


def book_returns_by_month(spark: SparkSession, root: str) -> DataFrame:
    return H.book_returns_by_month(_t(spark, root))


def supplier_entry_delays(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return H.supplier_entry_delays(_t(spark, root), days)


# --- mutations and snapshots -------------------------------------------------------------------

def _store(spark: SparkSession, job: str) -> SnapshotStore:
    return SnapshotStore(spark, run_folder(spark, job))


def _written(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    return write_new(df, run_folder(spark, job))


def _with_derived_columns(t: Tables, table: str) -> DataFrame:
    """The stored table with its derived columns added to its definition, which lasts.

    The definition names the files that are there, so no data are copied: rows written
    before the change read NULL in the new columns. It has one name per location, and
    running this again finds the columns in place."""
    spark, path = t.spark, table_path(t.root, table)
    name = f"{table}_{zlib.crc32(path.encode()):08x}"
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=t.table(table).schema)
    missing = [f"{c} {dtype.simpleString()}" for c, dtype in DERIVED_COLUMNS[table] if c not in spark.table(name).columns]
    if missing:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(missing)})")
    return spark.table(name)


def add_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """The supplier list with its nullable total columns."""
    return _with_derived_columns(_t(spark, root), "supplier_list")


def add_sales_and_staff_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """The derived columns added to accounts, invoices, staff and lines, with the rows that have none yet."""
    t, reports = _t(spark, root), []
    for table in ("customer_accounts", "sale_headers", "staff", "sale_details"):
        added = [c for c, _ in DERIVED_COLUMNS[table]]
        counts = _with_derived_columns(t, table).agg(
            F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in added])
        each = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(dtype.simpleString()).alias("column_type"), "row_count", F.col(c).alias("null_count"))
            for c, dtype in DERIVED_COLUMNS[table]]))
        reports.append(counts.select(F.lit(table).alias("table_name"), each.alias("each")).select("table_name", "each.*"))
    return reduce(DataFrame.unionByName, reports)


def apply_sale_detail_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    store = _store(spark, "apply_sale_detail_changes")
    version = store.commit({"sale_details": MU.apply_changes(t.sale_details, t.sale_detail_changes,
                                                           ["sale_id", "line_no"])})
    return store.read("sale_details", version)


def apply_sale_header_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(spark, "apply_sale_header_changes",
                    MU.apply_changes(t.sale_headers, t.sale_header_changes, ["sale_id"]))


def apply_purchase_detail_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(spark, "apply_purchase_detail_changes",
                    MU.apply_changes(t.purchase_details, t.purchase_detail_changes, ["purchase_id", "line_no"]))


def snapshot_change_set(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    before = distinct_rows(t.sale_details, "sale_details")
    after = MU.apply_changes(t.sale_details, t.sale_detail_changes, ["sale_id", "line_no"])
    return MU.change_set(before, after)


def _delete_customer_sales(spark: SparkSession, root: str, customer_id: int) -> tuple[SnapshotStore, str]:
    t = _t(spark, root)
    headers, lines = MU.cascade_delete(t.sale_headers, t.sale_details,
                                      ["sale_id"], F.col("customer_id") == F.lit(customer_id))
    store = _store(spark, "delete_customer_sales")
    return store, store.commit({"sale_details": distinct_rows(lines, "sale_details"), "sale_headers": headers})


def cascade_delete_customer_lines(spark: SparkSession, root: str, customer_id: int = CUSTOMER) -> DataFrame:
    store, version = _delete_customer_sales(spark, root, customer_id)
    return store.read("sale_details", version)


def cascade_delete_customer_invoices(spark: SparkSession, root: str, customer_id: int = CUSTOMER) -> DataFrame:
    store, version = _delete_customer_sales(spark, root, customer_id)
    return store.read("sale_headers", version)


def delete_sale_invoices_with_lines(spark: SparkSession, root: str, day: dt.date | str = REPORT_DAY) -> DataFrame:
    t = _t(spark, root)
    headers, lines = MU.cascade_delete(t.sale_headers, t.sale_details,
                                      ["sale_id"], F.col("sale_date") == date_lit(day))
    store = _store(spark, "delete_sale_invoices_with_lines")
    version = store.commit({"sale_details": distinct_rows(lines, "sale_details"), "sale_headers": headers})
    return store.read("sale_details", version)


def delete_customers_born_on(spark: SparkSession, root: str, day: dt.date | str = CUSTOMER_BIRTH_DATE) -> DataFrame:
    t = _t(spark, root)
    return MU.delete_where(t.customer_accounts, F.col("birth_date") == date_lit(day))


def update_customer_birth_date(spark: SparkSession, root: str, customer_id: int = CUSTOMER,
                               day: dt.date | str = CUSTOMER_BIRTH_DATE) -> DataFrame:
    t = _t(spark, root)
    nxt = MU.update_where(t.customer_accounts, F.col("customer_id") == F.lit(customer_id),
                         {"birth_date": date_lit(day)})
    return _written(spark, "update_customer_birth_date", nxt)


def append_sale_invoices(spark: SparkSession, root: str) -> DataFrame:
    """The header table with the invoices inserted by its change feed, given without channel
    and entry time. Only the new rows are written; the stored table stays where it is."""
    t, store = _t(spark, root), _store(spark, "append_sale_invoices")
    new = (M.inserted_images(t.sale_header_changes)
           .select("sale_id", "employee_id", "customer_id", "sale_date")
           .dropDuplicates(["sale_id"]).join(t.sale_headers.select("sale_id"), "sale_id", "left_anti"))
    store.commit({"sale_headers": MU.insert_rows(t.sale_headers.limit(0), new)}, mode="append")
    return store.read("sale_headers", base=t.sale_headers)


def compact_appended_lines(spark: SparkSession, root: str) -> DataFrame:
    """The line table with the lines inserted by its change feed, appended day by day and then merged."""
    t, store = _t(spark, root), _store(spark, "compact_appended_lines")
    new = M.inserted_images(t.sale_detail_changes).dropDuplicates(["change_id", "sign"]).withColumn("day", F.to_date("change_ts"))
    staged = run_folder(spark, "appended_lines")
    new.select("day", *t.sale_details.columns).write.partitionBy("day").parquet(staged)  # a day's append then reads that day only
    lines = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in t.sale_details.schema)}, day date").parquet(staged)
    append = lambda row: store.commit({"sale_details": lines.where(F.col("day") == F.lit(row.day)).drop("day")}, mode="append")
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(append, lines.select("day").distinct().collect()))
    store.compact("sale_details", t.sale_details.schema)
    return store.read("sale_details", base=t.sale_details)


def sales_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The sales facts after the change feeds, stored by month."""
    facts, folder = FA.sales_facts(FA.after_changes(_t(spark, root))), run_folder(spark, "sales_fact_table")
    write_by_month(facts, folder, "sale_month")
    return spark.read.schema(facts.schema).parquet(folder).select(*facts.columns)


def restate_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """The months that the change feeds alter, whose part of the stored monthly report is rewritten."""
    t, folder = _t(spark, root), run_folder(spark, "monthly_sales")
    old, new = FA.monthly_sales(t), checkpointed(FA.monthly_sales(FA.after_changes(t)), "monthly_sales")
    write_by_month(old, folder, "month")
    changed = checkpointed(FA.changed_months(spark.read.schema(old.schema).parquet(folder), new), "changed_months")
    write_by_month(new.join(changed.select("month"), "month", "left_semi"), folder, "month")
    return changed


def forget_inactive_customers(spark: SparkSession, root: str, cutoff: dt.date | str = FORGET_BEFORE) -> DataFrame:
    """Rows changed and left per table once customers who stayed away since ``cutoff`` are removed
    from all three tables in one commit."""
    t, store = _t(spark, root), _store(spark, "forget_inactive_customers")
    forgotten = checkpointed(FA.forgotten_customers(t, cutoff), "forgotten_customers")
    invoices = {name: FA.without_customers(t.table(name), forgotten) for name in ("sale_headers", "sale_header_changes")}
    accounts = t.customer_accounts.join(forgotten, "customer_id", "left_anti").select(*t.customer_accounts.columns)
    version = store.commit({"customer_accounts": accounts} | {name: df.select(*t.table(name).columns) for name, df in invoices.items()})
    changed = {"customer_accounts": forgotten} | {name: df.where("was_forgotten") for name, df in invoices.items()}
    count = lambda df: df.agg(F.count(F.lit(1))).scalar()
    one = spark.range(1)
    return reduce(DataFrame.unionByName, [
        one.select(F.lit(name).alias("table_name"), count(df).alias("rows_changed"), count(store.read(name, version)).alias("row_count"))
        for name, df in changed.items()])


# --- maintenance -------------------------------------------------------------------------------

def backfill_supplier_totals(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "backfill_supplier_totals", M.backfill_supplier_totals(_t(spark, root)))


def maintain_supplier_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(spark, "maintain_supplier_totals", M.maintain_supplier_totals(t, t.purchase_detail_changes))


def supplier_totals_whole_dong(spark: SparkSession, root: str) -> DataFrame:
    return M.supplier_totals_whole_dong(_t(spark, root))


def stamp_line_prices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(spark, "stamp_line_prices", M.stamp_line_prices(t, t.sale_detail_changes))


def count_new_customer_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(spark, "count_new_customer_invoices", M.count_new_customer_invoices(t, t.sale_header_changes))


def maintain_customer_invoice_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(spark, "maintain_customer_invoice_counts",
                    M.maintain_customer_invoice_counts(t, t.sale_header_changes))


def maintain_invoice_item_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(spark, "maintain_invoice_item_counts",
                    M.maintain_invoice_item_counts(t, t.sale_header_changes, t.sale_detail_changes))


def customer_invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "customer_invoice_totals", M.customer_invoice_totals(_t(spark, root)))


def refresh_employee_sales_counts(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                                  month: int = REPORT_MONTH) -> DataFrame:
    return _written(spark, "refresh_employee_sales_counts",
                    M.refresh_employee_sales_counts(_t(spark, root), year, month))


def refresh_employee_purchase_counts(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                                     month: int = REPORT_MONTH) -> DataFrame:
    return _written(spark, "refresh_employee_purchase_counts",
                    M.refresh_employee_purchase_counts(_t(spark, root), year, month))


def employee_monthly_invoice_total(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                                   month: int = REPORT_MONTH) -> DataFrame:
    return M.employee_monthly_invoice_total(_t(spark, root), year, month)


def top_employees_by_invoices(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                              month: int = REPORT_MONTH) -> DataFrame:
    return M.top_employees_by_invoices(M.refresh_employee_purchase_counts(_t(spark, root), year, month))


# --- data quality ------------------------------------------------------------------------------

def clean_sale_details(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines written as a table, orphan lines to a quarantine table.
    Both inputs are read with their declared schemas and checked first."""
    t = Tables({"sale_details": read_table(spark, root, "sale_details", verify=True),
                "sale_headers": read_table(spark, root, "sale_headers", verify=True)}, spark=spark, root=root)
    folder = run_folder(spark, "clean_sale_details")
    Q.orphan_sale_details(t).write.parquet(f"{folder}/orphans")
    return write_new(Q.clean_sale_details(t), f"{folder}/sale_details")


def quarantine_sale_details(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "quarantine_sale_details", Q.quarantine_sale_details(_t(spark, root)))


def quarantine_purchase_details(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "quarantine_purchase_details", Q.quarantine_purchase_details(_t(spark, root)))


def clean_book_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables({"book_catalog": read_table(spark, root, "book_catalog", verify=True)}, spark=spark, root=root)
    return _written(spark, "clean_book_catalog", Q.clean_book_catalog(t))


def validate_book_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, "validate_book_catalog", Q.validate_book_catalog(_t(spark, root)))


def catalog_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.catalog_duplicate_report(_t(spark, root))


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_change_report(read_table(spark, root, "sale_detail_changes"))


# --- streaming ---------------------------------------------------------------------------------

def _feed(root: str, feed: str) -> str:
    """The feed's files as a stream source path (a glob, so a table stored as
    one file and a table stored as a folder of files both work)."""
    return table_path(root, feed) + "*"


def stream_supplier_totals(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_supplier_totals")
    S.run_supplier_totals(spark, _t(spark, root), _feed(root, "purchase_detail_changes"), folder).awaitTermination()
    return S.read_supplier_totals(spark, folder)


def stream_customer_invoice_counts(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_customer_invoice_counts")
    S.run_customer_invoice_counts(spark, _t(spark, root), _feed(root, "sale_header_changes"),
                                  folder).awaitTermination()
    return S.read_customer_invoice_counts(spark, folder)


def stream_employee_monthly_invoices(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_employee_monthly_invoices")
    S.run_employee_monthly_invoices(spark, _t(spark, root), _feed(root, "sale_header_changes"),
                                    folder).awaitTermination()
    return S.read_employee_monthly_invoices(spark, folder)


def stream_invoice_item_counts(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_invoice_item_counts")
    S.run_invoice_item_counts(spark, _t(spark, root), _feed(root, "sale_detail_changes"), folder).awaitTermination()
    return S.read_invoice_item_counts(spark, folder)


def stream_daily_book_net_units(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_daily_book_net_units")
    S.run_daily_book_net_units(spark, _feed(root, "sale_detail_changes"), folder).awaitTermination()
    return S.read_daily_book_net_units(spark, folder)


def stream_hourly_change_counts(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_hourly_change_counts")
    feeds = ("sale_header_changes", "sale_detail_changes", "purchase_detail_changes")
    # the three feeds are independent streams with their own checkpoints, so they run side by side
    running = [S.run_change_images(spark, _feed(root, feed), feed, folder) for feed in feeds]
    for query in running:
        query.awaitTermination()
    return S.hourly_change_counts(spark, folder, feeds)


def stream_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_stock_levels")
    S.run_stock_levels(spark, _t(spark, root), _feed(root, "sale_detail_changes"), _feed(root, "purchase_detail_changes"), folder).awaitTermination()
    return S.read_stock_levels(spark, folder)


def stream_new_sales(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_new_sales")
    S.run_new_sales(spark, _t(spark, root), _feed(root, "sale_header_changes"), _feed(root, "sale_detail_changes"), folder).awaitTermination()
    return S.read_sink(spark, folder, S.NEW_SALES)


def stream_line_prices(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "stream_line_prices")
    S.run_line_prices(spark, _t(spark, root), _feed(root, "sale_detail_changes"), folder).awaitTermination()
    return S.read_sink(spark, folder, S.LINE_PRICES)


def ingest_change_feed(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "ingest_change_feed")
    S.run_ingest(spark, _feed(root, "sale_detail_changes"), "sale_detail_changes", folder).awaitTermination()
    return S.read_sink(spark, folder, SCHEMAS["sale_detail_changes"])


# --- SQL surface -------------------------------------------------------------------------------

def sql_yearly_purchase_cost_function(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    SQL.register_tables(_t(spark, root))
    SQL.register_functions(spark)
    return SQL.yearly_purchase_cost_call(spark, year)


def sql_best_selling_books_function(spark: SparkSession, root: str, month: int = REPORT_MONTH,
                                    year: int = REPORT_YEAR) -> DataFrame:
    SQL.register_tables(_t(spark, root))
    SQL.register_functions(spark)
    return SQL.best_selling_books_call(spark, month, year)


def sql_daily_sales_summary_call(spark: SparkSession, root: str, day: str = "2014-8-11") -> DataFrame:
    SQL.register_tables(_t(spark, root))
    return SQL.daily_sales_summary_call(spark, day)


def sql_list_report_functions(spark: SparkSession, root: str, n: int = 4, year: int = REPORT_YEAR) -> DataFrame:
    """Ids of the rows that each list report gives as a SQL table function."""
    SQL.register_tables(_t(spark, root))
    SQL.register_functions(spark)
    return spark.sql(SQL.LIST_REPORTS, args={
        "staff_day": "1990-09-11", "customer_day": "2001-5-17", "n": n, "year": year, "as_of": AS_OF.isoformat()})


# --- stock and past versions ---------------------------------------------------------------------

def book_stock_cover(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return ST.book_stock_cover(_t(spark, root), as_of)


def reorder_report(spark: SparkSession, root: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    return ST.reorder_report(_t(spark, root), as_of)


def revenue_at_sale_date_prices(spark: SparkSession, root: str) -> DataFrame:
    return ST.revenue_at_sale_date_prices(_t(spark, root))


def stock_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return ST.stock_count_reconciliation(_t(spark, root))


def stock_value_fifo(spark: SparkSession, root: str) -> DataFrame:
    return ST.stock_value_fifo(_t(spark, root))


def month_end_stock(spark: SparkSession, root: str) -> DataFrame:
    return ST.month_end_stock(_t(spark, root), FIRST_DAY, dt.date(2016, 6, 1))


def price_change_effect(spark: SparkSession, root: str, window: int = 90) -> DataFrame:
    return ST.price_change_effect(_t(spark, root), FIRST_DAY, AS_OF, window)


def gross_profit_fifo(spark: SparkSession, root: str) -> DataFrame:
    return ST.gross_profit_fifo(_t(spark, root), FIRST_DAY)


def book_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return FA.book_abc_classes(_t(spark, root), dt.date(2015, 7, 1), AS_OF)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return H.customer_cohort_retention(_t(spark, root))


def sale_header_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(spark, "sale_header_history", V.row_history(t.sale_headers, t.sale_header_changes, "sale_id"))


def change_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Number of images per feed and verdict; those that aren't ok go to a quarantine table per feed."""
    t, counts = _t(spark, root), []
    for feed, table in FEEDS.items():
        audited = checkpointed(V.audited_images(t.table(table), t.table(feed), KEYS[table]), f"audit/{feed}")
        write_new(audited.where("verdict != 'ok'"), run_folder(spark, f"quarantine/{feed}"))
        counts.append(audited.groupBy(F.lit(feed).alias("feed"), "verdict").agg(F.count(F.lit(1)).alias("images")))
    return reduce(DataFrame.unionByName, counts)


# --- estimates and baskets ---------------------------------------------------------------------

def approx_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return E.approx_buyers_by_month(_t(spark, root))


def invoice_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return E.invoice_value_quantiles(_t(spark, root))


def approx_top_books(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return E.approx_top_books(_t(spark, root), n)


def frequent_book_sets(spark: SparkSession, root: str, min_share: float = 0.002) -> DataFrame:
    return B.frequent_book_sets(_t(spark, root), min_share)


def book_pair_counts(spark: SparkSession, root: str, min_invoices: int = 20) -> DataFrame:
    return B.book_pair_counts(_t(spark, root), min_invoices)


# --- models ------------------------------------------------------------------------------------

def book_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return MO.book_sales_trend(_t(spark, root))


def book_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return MO.book_demand_forecast(_t(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return MO.customer_segments(_t(spark, root))


def book_recommendations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return MO.book_recommendations(_t(spark, root), k)


# --- batch plans -------------------------------------------------------------------------------

def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    return N.nightly_refresh(spark, root, run_folder(spark, "nightly_refresh"), REPORT_YEAR, REPORT_MONTH, AS_OF)
