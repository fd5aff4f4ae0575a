"""SQL surface: the tables as temporary views, reports as SQL functions and a
parameterised statement.

``register_tables`` names the tables in the session catalog;
``register_functions`` adds ``yearly_purchase_cost(year)``, a scalar function
that reads the tables and can be called in a select list, and
``best_selling_books(month, year)``, ``employees_born_on(day)``,
``customers_born_on(day)``, ``top_employees_by_revenue(n, year)`` and
``stale_books(as_of)``, table functions selectable in FROM.
Spark inlines them into the calling query, so the date range still reaches
the Parquet scans and the top-10 still runs as a per-task limited window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from inkwell.sources.tables import Tables

TABLES = ("book_catalog", "sale_headers", "sale_details", "purchase_headers", "purchase_details",
          "staff", "customer_accounts")

# Parameter-free views the functions select from: distinct lines with their
# header date, and one catalog row per book.
VIEWS = {
    "catalog_books": "SELECT DISTINCT * FROM book_catalog",
    "sale_line_facts": """
        SELECT DISTINCT d.sale_id, d.line_no, d.book_id, d.qty, h.sale_date
        FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id""",
    "purchase_line_facts": """
        SELECT DISTINCT d.purchase_id, d.line_no, d.book_id, d.qty, h.purchase_date
        FROM purchase_details d JOIN purchase_headers h ON d.purchase_id = h.purchase_id""",
}

YEARLY_PURCHASE_COST = """
CREATE OR REPLACE TEMPORARY FUNCTION yearly_purchase_cost(y INT)
RETURNS DECIMAL(38,4)
RETURN (
  SELECT CAST(SUM(CAST(l.qty AS BIGINT) * b.purchase_price) AS DECIMAL(38,4))
  FROM purchase_line_facts l JOIN catalog_books b ON l.book_id = b.book_id
  WHERE l.purchase_date >= make_date(y, 1, 1) AND l.purchase_date < make_date(y + 1, 1, 1)
)
"""

BEST_SELLING_BOOKS = """
CREATE OR REPLACE TEMPORARY FUNCTION best_selling_books(m INT, y INT)
RETURNS TABLE (book_id STRING, title STRING, publisher_id STRING, purchase_price DECIMAL(19,4),
               sale_price DECIMAL(19,4), stock_qty INT, updated_at TIMESTAMP_NTZ)
RETURN
  SELECT c.book_id, c.title, c.publisher_id, c.purchase_price, c.sale_price, c.stock_qty, c.updated_at
  FROM catalog_books c
  JOIN (SELECT book_id FROM sale_line_facts
        WHERE sale_date >= make_date(y, m, 1) AND sale_date < add_months(make_date(y, m, 1), 1)
          AND book_id IS NOT NULL
        GROUP BY book_id
        ORDER BY SUM(qty) DESC NULLS LAST, book_id
        LIMIT 10) winners
    ON c.book_id = winners.book_id
"""

STAFF_COLUMNS = "employee_id STRING, employee_name STRING, birth_date DATE, hire_date DATE, role STRING"

EMPLOYEES_BORN_ON = f"""
CREATE OR REPLACE TEMPORARY FUNCTION employees_born_on(day STRING)
RETURNS TABLE ({STAFF_COLUMNS})
RETURN SELECT * FROM staff WHERE birth_date = to_date(day, 'y-M-d')
"""

CUSTOMERS_BORN_ON = """
CREATE OR REPLACE TEMPORARY FUNCTION customers_born_on(day STRING)
RETURNS TABLE (customer_id BIGINT, customer_name STRING, birth_date DATE, email STRING, joined_on DATE)
RETURN SELECT * FROM customer_accounts WHERE birth_date = to_date(day, 'y-M-d')
"""

TOP_EMPLOYEES_BY_REVENUE = f"""
CREATE OR REPLACE TEMPORARY FUNCTION top_employees_by_revenue(n INT, y INT)
RETURNS TABLE ({STAFF_COLUMNS})
RETURN
  SELECT s.* FROM staff s LEFT SEMI JOIN (
    SELECT employee_id FROM (
      SELECT h.employee_id, row_number() OVER (
        ORDER BY SUM(CAST(l.qty AS BIGINT) * b.sale_price) DESC NULLS LAST, h.employee_id NULLS LAST) AS place
      FROM sale_line_facts l JOIN sale_headers h ON l.sale_id = h.sale_id
      LEFT JOIN catalog_books b ON l.book_id = b.book_id
      WHERE h.sale_date >= make_date(y, 1, 1) AND h.sale_date < make_date(y + 1, 1, 1)
      GROUP BY h.employee_id)
    WHERE place <= n) winners
  ON s.employee_id = winners.employee_id
"""

STALE_BOOKS = """
CREATE OR REPLACE TEMPORARY FUNCTION stale_books(as_of STRING)
RETURNS TABLE (book_id STRING, title STRING, publisher_id STRING, purchase_price DECIMAL(19,4),
               sale_price DECIMAL(19,4), stock_qty INT, updated_at TIMESTAMP_NTZ)
RETURN
  SELECT c.* FROM catalog_books c LEFT ANTI JOIN (
    SELECT book_id FROM sale_line_facts WHERE sale_date >= make_date(year(to_date(as_of, 'y-M-d')) - 1, 1, 1)) recent
  ON c.book_id = recent.book_id
"""

LIST_REPORTS = """
SELECT 'employees_born_on' AS report, employee_id AS entity_id FROM employees_born_on(:staff_day)
UNION ALL SELECT 'top_employees_by_revenue', employee_id FROM top_employees_by_revenue(:n, :year)
UNION ALL SELECT 'customers_born_on', CAST(customer_id AS STRING) FROM customers_born_on(:customer_day)
UNION ALL SELECT 'stale_books', book_id FROM stale_books(:as_of)
"""

DAILY_SALES_SUMMARY = """
SELECT
  (SELECT COUNT(sale_id) FROM sale_headers WHERE sale_date = to_date(:day, 'y-M-d')) AS invoice_count,
  (SELECT CAST(SUM(CAST(l.qty AS BIGINT) * b.sale_price) AS DECIMAL(38,4))
   FROM sale_line_facts l JOIN catalog_books b ON l.book_id = b.book_id
   WHERE l.sale_date = to_date(:day, 'y-M-d')) AS revenue
"""


def register_tables(t: Tables, names=TABLES) -> None:
    """Name the tables and the parameter-free fact views in the session."""
    for name in names:
        t.table(name).createOrReplaceTempView(name)
    for name, text in VIEWS.items():
        t.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")


def register_functions(spark: SparkSession) -> None:
    for text in (YEARLY_PURCHASE_COST, BEST_SELLING_BOOKS, EMPLOYEES_BORN_ON, CUSTOMERS_BORN_ON, TOP_EMPLOYEES_BY_REVENUE, STALE_BOOKS):
        spark.sql(text)


def yearly_purchase_cost_call(spark: SparkSession, year: int) -> DataFrame:
    return spark.sql("SELECT yearly_purchase_cost(:year) AS purchase_cost", args={"year": int(year)})


def best_selling_books_call(spark: SparkSession, month: int, year: int) -> DataFrame:
    return spark.sql("SELECT * FROM best_selling_books(:month, :year)", args={"month": int(month), "year": int(year)})


def daily_sales_summary_call(spark: SparkSession, day: str | dt.date) -> DataFrame:
    """The daily summary as one bound statement; the day may be text with
    unpadded month and day such as '2014-8-11'."""
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return spark.sql(DAILY_SALES_SUMMARY, args={"day": text}).selectExpr(
        "CAST(invoice_count AS BIGINT) AS invoice_count", "revenue")
