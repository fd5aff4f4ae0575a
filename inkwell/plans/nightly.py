"""The nightly batch: clean the extracts, apply the change feeds, refresh the
derived columns and write the reports.

The invoice and line extracts are first staged once: exact repeats removed
and written bucketed by invoice id, so every later step that groups lines by
their key or joins them to their headers reads co-partitioned data and
shuffles neither side. The next snapshot is then written in one commit, and
the reports are computed from what was written, which cuts the lineage
between the two halves; the reports are committed together afterwards.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import history as H
from inkwell.operators import maintenance as M
from inkwell.operators import quality as Q
from inkwell.operators import reports as R
from inkwell.operators.mutations import apply_changes
from inkwell.sources.snapshots import SnapshotStore
from inkwell.sources.schemas import KEYS
from inkwell.sources.tables import Tables, distinct_rows, read_table

RAW = ("book_catalog", "sale_headers", "sale_details", "purchase_headers", "purchase_details",
       "sale_header_changes", "sale_detail_changes", "purchase_detail_changes", "customer_accounts",
       "supplier_list", "staff", "publisher_list")


# Invoice tables staged bucketed by their invoice id. Headers and their lines
# are joined, so they share a number of buckets.
STAGED = {
    "sale_id": ("sale_headers", "sale_details"),
    "purchase_id": ("purchase_headers", "purchase_details"),
}
#: Lines in a bucket, some 100 MB of them in memory.
BUCKET_ROWS = 4_000_000


def bucket_count(lines: DataFrame) -> int:
    """Buckets for invoice lines: one per ``BUCKET_ROWS``, and at least as many
    as the session has shuffle partitions. Parquet footers give the row count."""
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(lines.count() / BUCKET_ROWS))


def stage_inputs(raw: Tables, folder: str, buckets: int | None = None) -> tuple[Tables, list[str]]:
    """The bundle with its invoice tables written bucketed by invoice id into
    ``folder``, and the names of the external tables that this defines in the
    session catalog. Lines are dealt to their buckets first and lose their
    exact repeats there, so they are shuffled once; each bucket is one file."""
    spark = raw.spark
    token = uuid.uuid4().hex[:12]
    counts = {key: buckets or bucket_count(raw.table(lines)) for key, (_, lines) in STAGED.items()}

    def stage(item: tuple[str, str]) -> tuple[str, str]:
        key, name = item
        df = raw.table(name).repartition(counts[key], key)
        if name == STAGED[key][1]:
            df = distinct_rows(df, name)
        table = f"staged_{name}_{token}"
        df.write.bucketBy(counts[key], key).sortBy(*KEYS[name]).option("path", f"{folder}/{name}").saveAsTable(table)
        return name, table

    staged, defined = raw, []
    with ThreadPoolExecutor(max_workers=4) as pool:
        for name, table in pool.map(stage, [(key, name) for key, names in STAGED.items() for name in names]):
            staged = staged.with_table(name, spark.table(table))
            defined.append(table)
    return staged, defined


def next_snapshot(t: Tables, year: int, month: int) -> dict[str, DataFrame]:
    """Every table of the next snapshot, with its derived columns current."""
    headers = apply_changes(t.sale_headers, t.sale_header_changes, ["sale_id"])
    purchases = apply_changes(t.purchase_details, t.purchase_detail_changes, ["purchase_id", "line_no"])
    after = t.with_table("sale_headers", headers).with_table("purchase_details", purchases)
    customers = M.customer_invoice_totals(after.with_table(
        "sale_details", apply_changes(t.sale_details, t.sale_detail_changes, ["sale_id", "line_no"])))
    return {
        "book_catalog": Q.clean_book_catalog(t),
        "sale_details": M.stamp_line_prices(t, t.sale_detail_changes),
        "sale_headers": M.maintain_invoice_item_counts(t, t.sale_header_changes, t.sale_detail_changes),
        "purchase_details": purchases,
        "supplier_list": M.maintain_supplier_totals(t, t.purchase_detail_changes),
        "customer_accounts": customers,
        "staff": M.refresh_employee_purchase_counts(after, year, month),
        "sale_quarantine": Q.quarantine_sale_details(t),
        "purchase_quarantine": Q.quarantine_purchase_details(t),
        "catalog_issues": Q.validate_book_catalog(t),
    }


def reports(t: Tables, as_of: dt.date) -> dict[str, DataFrame]:
    return {
        "daily_sales_series": H.daily_sales_series(t),
        "monthly_book_units": H.monthly_book_units(t),
        "yearly_summary": H.yearly_summary(t),
        "book_stock_ledger": H.book_stock_ledger(t),
        "stale_books_by_publisher": R.stale_books_by_publisher(t, as_of),
        "inactive_customers": H.inactive_customers(t, as_of),
    }


def nightly_refresh(spark: SparkSession, root: str, out: str, year: int, month: int,
                    as_of: dt.date, buckets: int | None = None) -> DataFrame:
    """Run the batch from the extracts under ``root`` into the store at
    ``out``; returns one row per written table with its row count.
    ``buckets`` is the bucket count of the staged invoice tables, which
    otherwise follows the number of lines. The staged tables' definitions are
    dropped at the end; their files stay in the store's folder."""
    raw = Tables({name: read_table(spark, root, name, verify=True) for name in RAW}, spark=spark, root=root)
    staged, defined = stage_inputs(raw, f"{out}/staging", buckets)
    store = SnapshotStore(spark, out)
    snapshot = next_snapshot(staged, year, month)
    version = store.commit(snapshot)
    fresh = staged
    for name in ("book_catalog", "sale_details", "sale_headers", "purchase_details", "customer_accounts"):
        fresh = fresh.with_table(name, store.read(name, version))
    written = reports(fresh, as_of)
    report_version = store.commit(written)
    for table in defined:
        spark.sql(f"DROP TABLE {table}")
    summary = None
    for v, names in ((version, snapshot), (report_version, written)):
        for name in names:
            part = store.read(name, v).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
                F.lit(name).alias("table"), F.lit(v).alias("version"), "rows")
            summary = part if summary is None else summary.unionByName(part)
    return summary
