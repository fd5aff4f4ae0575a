"""Versioned snapshots: tables committed together appear together or not at all."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from inkwell.plans import nightly as N
from inkwell.plans.transactions import InvoiceRejected, post_purchase_invoice
from inkwell.sources.schemas import SCHEMAS
from inkwell.sources.snapshots import SnapshotStore
from inkwell.sources.tables import Tables


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_failed_commit_leaves_the_previous_state(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="inkwell-store-"))
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, 10)], "k int, n int")
    store.commit({"a": a, "b": b})
    # the second table fails while it is being written, after the first was written
    broken = spark.createDataFrame([(2, 0)], "k int, n int").withColumn(
        "n", F.when(F.col("k") == 2, F.raise_error(F.lit("disk gone"))).otherwise(F.col("n")).cast("int"))
    with pytest.raises(Exception):
        store.commit({"a": spark.createDataFrame([(2, "y")], "k int, v string"), "b": broken})
    assert _sorted(store.read("a")) == [(1, "x")]
    assert _sorted(store.read("b")) == [(1, 10)]


def test_appends_add_to_the_newest_replacement(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="inkwell-store-"))
    base = spark.createDataFrame([(0, "base")], "k int, v string")
    store.commit({"t": spark.createDataFrame([(1, "a")], "k int, v string")}, mode="append")
    assert _sorted(store.read("t", base=base)) == [(0, "base"), (1, "a")]
    store.commit({"t": spark.createDataFrame([(5, "r")], "k int, v string")})
    store.commit({"t": spark.createDataFrame([(6, "b")], "k int, v string")}, mode="append")
    assert _sorted(store.read("t", base=base)) == [(5, "r"), (6, "b")]


def _purchases(spark):
    headers = spark.createDataFrame([(1, "E1", "S1", dt.date(2015, 1, 2), None)], SCHEMAS["purchase_headers"])
    lines = spark.createDataFrame([(1, 1, "A", 3)], SCHEMAS["purchase_details"])
    return Tables({"purchase_headers": headers, "purchase_details": lines})


def test_posted_invoice_shows_header_and_lines(spark):
    t = _purchases(spark)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="inkwell-store-"))
    header = spark.createDataFrame([(2, "E1", "S1", dt.date(2015, 2, 1), None)], SCHEMAS["purchase_headers"])
    lines = spark.createDataFrame([(2, 1, "A", 4), (2, 2, "B", None)], SCHEMAS["purchase_details"])
    post_purchase_invoice(store, t, header, lines)
    assert sorted(r.purchase_id for r in store.read("purchase_headers", base=t.purchase_headers).collect()) == [1, 2]
    assert _sorted(store.read("purchase_details", base=t.purchase_details)) == [(1, 1, "A", 3), (2, 1, "A", 4),
                                                                                 (2, 2, "B", None)]


@pytest.mark.parametrize("header_id,line_rows", [
    (1, [(1, 5, "A", 1)]),                      # the purchase id already exists
    (3, [(3, 1, "A", 1), (4, 1, "B", 1)]),      # a line of another invoice
    (3, [(3, 1, "A", 1), (3, 1, "B", 1)]),      # a repeated line key
])
def test_rejected_invoice_writes_nothing(spark, header_id, line_rows):
    t = _purchases(spark)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="inkwell-store-"))
    header = spark.createDataFrame([(header_id, "E1", "S1", dt.date(2015, 2, 1), None)], SCHEMAS["purchase_headers"])
    with pytest.raises(InvoiceRejected):
        post_purchase_invoice(store, t, header, spark.createDataFrame(line_rows, SCHEMAS["purchase_details"]))
    assert store.versions().count() == 0


def test_staged_tables_hold_each_line_once_in_buckets_that_need_no_shuffle(spark, odd_dir):
    raw = Tables.load(spark, odd_dir)
    staged, defined = N.stage_inputs(raw, tempfile.mkdtemp(prefix="inkwell-staged-"))
    try:
        assert _sorted(staged.sale_details.select("sale_id", "line_no")) == _sorted(raw.sale_details.select("sale_id", "line_no").distinct())
        assert staged.sale_headers.count() == raw.sale_headers.count()
        joined = staged.sale_details.hint("merge").join(staged.sale_headers, "sale_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for table in defined:
            spark.sql(f"DROP TABLE {table}")
