"""Table mutations on small hand-built tables, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from inkwell.operators import mutations as MU
from inkwell.sources.schemas import SCHEMAS

LINES = "sale_id bigint, line_no int, book_id string, qty int"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_delete_where_keeps_rows_whose_condition_is_null(spark):
    accounts = spark.createDataFrame(
        [(1, dt.date(2001, 5, 17)), (2, None), (3, dt.date(1999, 1, 1)), (4, dt.date(2001, 5, 17))],
        "customer_id bigint, birth_date date")
    out = MU.delete_where(accounts, F.col("birth_date") == F.lit(dt.date(2001, 5, 17)))
    assert sorted(r.customer_id for r in out.collect()) == [2, 3]


def test_update_where_sees_the_old_row_in_every_assignment(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, 30, 40), (None, 50, 60)], "k int, a int, b int")
    out = MU.update_where(df, F.col("k") == 1, {"a": F.col("b"), "b": F.col("a")})
    assert _rows(out) == [(1, 20, 10), (2, 30, 40), (None, 50, 60)]


def test_update_from_leaves_unmatched_rows(spark):
    staff = spark.createDataFrame([("E1", 5), ("E2", None), ("E3", 7)], "employee_id string, invoice_count bigint")
    counts = spark.createDataFrame([("E1", 2), ("E2", 9), ("E9", 1)], "employee_id string, n bigint")
    out = MU.update_from(staff, counts, ["employee_id"], {"invoice_count": "n"})
    assert _rows(out) == [("E1", 2), ("E2", 9), ("E3", 7)]


def test_insert_rows_fills_missing_columns_with_null(spark):
    headers = spark.createDataFrame([], SCHEMAS["sale_headers"])
    new = spark.createDataFrame([(7, "E1", None, dt.date(2014, 5, 2))],
                                "sale_id bigint, employee_id string, customer_id bigint, sale_date date")
    out = MU.insert_rows(headers, new).collect()
    assert len(out) == 1 and out[0].created_at is None and out[0].channel is None and out[0].sale_id == 7


def test_cascade_delete_removes_children_of_deleted_parents_only(spark):
    headers = spark.createDataFrame([(1, 100), (2, 200), (3, None)], "sale_id bigint, customer_id bigint")
    lines = spark.createDataFrame([(1, 1, "A", 1), (1, 2, "B", 2), (2, 1, "A", 3), (3, 1, "C", 4),
                                   (4, 1, "D", 5)], LINES)
    parent, child = MU.cascade_delete(headers, lines, ["sale_id"], F.col("customer_id") == 100)
    assert sorted(r.sale_id for r in parent.collect()) == [2, 3]
    # the orphan line of invoice 4 has no parent to delete it, so it stays
    assert sorted((r.sale_id, r.line_no) for r in child.collect()) == [(2, 1), (3, 1), (4, 1)]


def test_change_set_round_trip_with_repeats_and_nulls(spark):
    before = spark.createDataFrame([(1, 1, "A", 2), (1, 1, "A", 2), (1, 2, None, 3), (2, 1, "B", None)], LINES)
    after = spark.createDataFrame([(1, 1, "A", 2), (1, 2, None, 3), (2, 1, "B", 4), (3, 1, "C", 1)], LINES)
    changes = MU.change_set(before, after)
    assert _rows(changes) == [(1, 1, "A", 2, -1), (2, 1, "B", 4, 1), (2, 1, "B", None, -1), (3, 1, "C", 1, 1)]
    # applying the signed images to `before` as multisets gives `after` back
    cols = before.columns
    plus = changes.where("sign = 1").select(*cols)
    minus = changes.where("sign = -1").select(*cols)
    rebuilt = before.exceptAll(minus).unionByName(plus)
    assert _rows(rebuilt) == _rows(after)


def test_change_set_of_an_unchanged_table_is_empty(spark):
    df = spark.createDataFrame([(1, 1, "A", 2), (1, 2, None, None)], LINES)
    assert MU.change_set(df, df).count() == 0


def test_apply_changes_takes_the_last_image_of_each_key(spark):
    snapshot = spark.createDataFrame([(1, 1, "A", 2), (1, 1, "A", 2), (1, 2, "B", 3), (2, 1, "C", 1)], LINES)
    feed_schema = LINES + ", sign int, change_id bigint"
    feed = spark.createDataFrame([
        (1, 1, "A", 2, -1, 10), (1, 1, "A", 5, 1, 10),   # update
        (1, 1, "A", 5, 1, 10),                           # repeated delivery
        (1, 2, "B", 3, -1, 11),                          # delete
        (2, 1, "C", 1, -1, 12), (2, 1, "C", 9, 1, 12),   # update ...
        (2, 1, "C", 9, -1, 13),                          # ... then delete
        (3, 1, "D", None, 1, 14),                        # insert with unknown qty
    ], feed_schema)
    out = MU.apply_changes(snapshot, feed, ["sale_id", "line_no"])
    assert _rows(out) == [(1, 1, "A", 5), (3, 1, "D", None)]
