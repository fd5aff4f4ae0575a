"""Models checked against direct recomputation and by held-out purchases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from inkwell.plans import jobs
from tests.compare import duckdb_rows

MONTHLY_UNITS = """
WITH lines AS (SELECT DISTINCT d.*, h.sale_date FROM sale_details d
               JOIN (SELECT DISTINCT sale_id, sale_date FROM sale_headers) h USING (sale_id)
               WHERE d.book_id IS NOT NULL AND h.sale_date >= DATE '{start}' AND h.sale_date < DATE '{end}')
SELECT book_id, (year(sale_date) - {y0}) * 12 + month(sale_date) - {m0} AS t, SUM(COALESCE(qty, 0)) AS y
FROM lines GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_demand_forecast_matches_a_direct_least_squares_fit(spark, scale):
    from tests.conftest import data_dir
    root = f"{data_dir()}/{scale}"
    out = {r.book_id: r for r in jobs.book_demand_forecast(spark, root).collect()}
    target = next(iter(out.values())).forecast_month
    m = target.year * 12 + target.month - 1 - 12
    start = dt.date(m // 12, m % 12 + 1, 1)
    sql = MONTHLY_UNITS.format(start=start, end=target, y0=start.year, m0=start.month)
    series: dict[str, np.ndarray] = {}
    for book, t, y in duckdb_rows(root, sql)[1]:
        series.setdefault(book, np.zeros(12))[t] += y
    assert set(out) == set(series)
    for book, y in series.items():
        slope, intercept = np.polyfit(np.arange(12), y, 1)
        assert out[book].forecast_units == pytest.approx(max(0.0, intercept + 12 * slope), abs=1e-6)
        assert out[book].recent_average == pytest.approx(y.mean())
        assert out[book].reorder_units >= 0


SEGMENT_INPUT = """
SELECT h.customer_id, COUNT(DISTINCT h.sale_id) AS frequency, MAX(h.sale_date) AS last_sale
FROM sale_headers h WHERE h.customer_id IS NOT NULL
  AND h.customer_id IN (SELECT customer_id FROM customer_accounts) GROUP BY 1
"""


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_recommendations_are_unbought_and_ranked(spark, scale):
    from tests.conftest import data_dir
    root = f"{data_dir()}/{scale}"
    recs = jobs.book_recommendations(spark, root, k=5)
    bought = set(duckdb_rows(root, """
        SELECT DISTINCT h.customer_id, d.book_id FROM sale_details d JOIN sale_headers h USING (sale_id)
        WHERE h.customer_id IS NOT NULL AND d.book_id IS NOT NULL""")[1])
    per_customer: dict[int, list[int]] = {}
    for r in recs.collect():
        assert (r.customer_id, r.book_id) not in bought
        per_customer.setdefault(r.customer_id, []).append(r.rank)
    assert per_customer
    for ranks in per_customer.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 5
