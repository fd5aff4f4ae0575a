"""Sketch-based estimates stay within their stated error of the exact answer."""

from __future__ import annotations

import bisect

import pytest

from inkwell.plans import jobs
from tests.compare import duckdb_rows

EXACT_BUYERS = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, COUNT(DISTINCT customer_id) AS buyers
FROM sale_headers WHERE customer_id IS NOT NULL GROUP BY 1
"""

INVOICE_VALUES = """
WITH lines AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers h USING (sale_id)),
books AS (SELECT DISTINCT * FROM book_catalog)
SELECT CAST(year(h.sale_date) AS INT) AS year, l.sale_id, SUM(l.qty * b.sale_price) AS value
FROM lines l JOIN (SELECT DISTINCT sale_id, sale_date FROM sale_headers) h USING (sale_id)
LEFT JOIN books b USING (book_id)
GROUP BY 1, 2 HAVING SUM(l.qty * b.sale_price) IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_buyers_per_month_within_five_percent(spark, scale):
    from tests.conftest import data_dir
    root = f"{data_dir()}/{scale}"
    exact = dict(duckdb_rows(root, EXACT_BUYERS)[1])
    got = {r.month: r.buyers for r in jobs.approx_buyers_by_month(spark, root).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_invoice_value_quantiles_are_invoice_values_of_the_right_rank(spark, scale):
    from tests.conftest import data_dir
    root = f"{data_dir()}/{scale}"
    per_year: dict[int, list] = {}
    for year, _sale_id, value in duckdb_rows(root, INVOICE_VALUES)[1]:
        per_year.setdefault(year, []).append(value)
    got = {r.year: r for r in jobs.invoice_value_quantiles(spark, root).collect()}
    assert set(got) == set(per_year)
    for year, values in per_year.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[year], name)
            assert v in set(values), (year, name, v)
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            target = q * n
            # some rank held by this value lies within 1% of n of the exact rank
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (year, name, lo, hi, target)
