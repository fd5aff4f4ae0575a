"""Stored tables that grow: appends, merged appends, single months, added columns."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from inkwell.operators import reports as R
from inkwell.plans import jobs
from inkwell.sources.schemas import SCHEMAS
from inkwell.sources.snapshots import SnapshotStore, write_by_month
from inkwell.sources.tables import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merged_appends_read_the_same(spark):
    root = tempfile.mkdtemp(prefix="inkwell-store-")
    store, one = SnapshotStore(spark, root), lambda k: spark.createDataFrame([(k, "x")], "k int, v string")
    base = one(0)
    assert store.compact("t", base.schema) is None
    for k in (1, 2, 2, 3):
        store.commit({"t": one(k)}, mode="append")
    begun = store.read("t", base=base)  # a reader that started before the merge
    merged = store.compact("t", base.schema)
    assert rows(begun) == rows(store.read("t", base=base)) == [(k, "x") for k in (0, 1, 2, 2, 3)]
    assert len(glob.glob(f"{root}/versions/{merged}/t/part-*")) == 1
    assert store.compact("t", base.schema) is None
    store.commit({"t": one(4)}, mode="append")
    store.compact("t", base.schema)
    assert rows(store.read("t", base=base)) == [(k, "x") for k in (0, 1, 2, 2, 3, 4)]
    store.commit({"t": one(9)})
    assert rows(store.read("t", base=base)) == [(9, "x")]


def test_appending_invoices_writes_only_the_new_ones(spark, sf_small):
    written = lambda: set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/inkwell/append_sale_invoices/**/part-*.parquet", recursive=True))
    before = written()
    after = jobs.append_sale_invoices(spark, sf_small)
    new = spark.read.parquet(*sorted(written() - before)).count()
    assert 0 < new == after.count() - Tables.load(spark, sf_small).sale_headers.count()


def test_one_month_is_replaced_alone(spark, tmp_path):
    month = lambda m, n: [(dt.date(2015, m, 1), i) for i in range(n)]
    frame = lambda data: spark.createDataFrame(data, "month date, n int")
    folder = str(tmp_path / "facts")
    write_by_month(frame(month(1, 5) + month(2, 5) + month(3, 5)), folder, "month")
    files = lambda m: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/month=2015-0{m}-01/*")}
    others, second = files(1) | files(3), files(2)
    write_by_month(frame(month(2, 2)), folder, "month")
    assert files(1) | files(3) == others and not set(files(2)) & set(second)
    assert rows(spark.read.parquet(folder).groupBy("month").count()) == [(dt.date(2015, m, 1), n) for m, n in ((1, 5), (2, 2), (3, 5))]


def test_added_columns_last_and_copy_nothing(spark, sf_small):
    parts = lambda: glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/**/*.parquet", recursive=True)
    before, tables = len(parts()), {t.name for t in spark.catalog.listTables()}
    first = jobs.add_derived_columns(spark, sf_small)
    again = jobs.add_derived_columns(spark, sf_small)
    assert len(parts()) == before and first.schema == again.schema
    own = [f"{sf_small}/supplier_list.parquet"]  # the session may hold definitions of other folders' tables too
    named = [t.name for t in spark.catalog.listTables() if t.name.startswith("supplier_list_")
             and [f.removeprefix("file://") for f in spark.table(t.name).inputFiles()] == own]
    assert len(named) == 1 and tables - {named[0]} == {t.name for t in spark.catalog.listTables()} - {named[0]}
    assert {"total_units", "total_amount"} <= set(spark.table(named[0]).columns) and spark.table(named[0]).count() == first.count()


@pytest.fixture(scope="module")
def shop(spark):
    at = dt.datetime(2016, 1, 1)
    catalog = [(b, b, "P1", None, None, stock, at) for b, stock in (("SOLD", 5), ("OLD", 7), ("NEVER", 11))]
    headers = [(1, None, None, dt.date(2016, 3, 1), at, "store"), (2, None, None, dt.date(2012, 3, 1), at, "store")]
    return lambda *books: Tables({
        "book_catalog": spark.createDataFrame(catalog, SCHEMAS["book_catalog"]), "sale_headers": spark.createDataFrame(headers, SCHEMAS["sale_headers"]),
        "publisher_list": spark.createDataFrame([("P1", "One", None)], SCHEMAS["publisher_list"]),
        "sale_details": spark.createDataFrame([(sale, n, book, 1) for n, (sale, book) in enumerate(books)], SCHEMAS["sale_details"])})


def test_one_recent_sale_of_no_book_empties_the_strict_list(shop):
    stale = lambda t: {r.book_id for r in R.stale_books_strict(t, dt.date(2016, 7, 1)).collect()}
    assert stale(shop((1, "SOLD"), (2, "OLD"), (2, None))) == {"OLD", "NEVER"}
    assert stale(shop((1, "SOLD"), (2, "OLD"), (1, None))) == set()


def test_publisher_with_a_title_never_sold(shop):
    assert tuple(R.publisher_stock(shop((1, "SOLD"), (2, "OLD")), "P1").first()) == (23, 11, 12)
