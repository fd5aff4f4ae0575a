"""Reports over large tables divide their work into tasks of bounded size."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from inkwell.operators import stock
from inkwell.plans import jobs
from inkwell.sources.tables import TASK_SIZES, Tables, read_table

REPORTS = (
    "book_pair_counts",
    "sql_list_report_functions",
    "invoice_value_quantiles",
    "yearly_stock_after_sales",
    "yearly_stock_flow",
    "daily_sales_series",
    "price_change_effect",
    "revenue_at_sale_date_prices",
    "customer_segments",
    "stock_count_reconciliation",
    "customer_invoice_totals",
    "stale_books_strict",
    "book_sales_trend",
    "monthly_book_units",
    "top_books_each_month",
    "yearly_summary",
)


@pytest.mark.parametrize("name", REPORTS)
def test_a_report_bounds_its_tasks(spark, sf_small, name):
    session = spark.newSession()
    getattr(jobs, name)(session, sf_small)
    assert {setting: session.conf.get(setting) for setting in TASK_SIZES} == TASK_SIZES


def test_settings_of_the_session_stay(spark, sf_small):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3m")
    read_table(session, sf_small, "staff")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "3m"


def test_month_end_stock_deals_its_rows_by_book_once(spark, sf_small, capsys):
    stock.month_end_stock(Tables.load(spark, sf_small), dt.date(2011, 1, 1), dt.date(2016, 6, 1)).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan[: plan.index("Union")].replace("Exchange hashpartitioning(book_id", "", 1)
