-- The standard one-row reports as labelled text; NULL, zero and negative values print as 0.
WITH books AS (SELECT DISTINCT * FROM book_catalog),
day_lines AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
              WHERE h.sale_date = DATE '2014-08-11'),
supp_lines AS (SELECT DISTINCT d.* FROM purchase_details d JOIN purchase_headers h ON d.purchase_id = h.purchase_id
               WHERE h.supplier_id = 'NCC0000001'),
s14 AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
        WHERE year(h.sale_date) = 2014),
p14 AS (SELECT DISTINCT d.* FROM purchase_details d JOIN purchase_headers h ON d.purchase_id = h.purchase_id
        WHERE year(h.purchase_date) = 2014),
pub AS (SELECT * FROM books WHERE publisher_id = 'PUB-009'
        AND publisher_id IN (SELECT publisher_id FROM publisher_list)),
sold AS (SELECT DISTINCT d.book_id FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
         WHERE d.book_id IS NOT NULL),
pubstock AS (SELECT CAST(SUM(stock_qty) AS BIGINT) AS total_stock,
                    CAST(SUM(CASE WHEN book_id NOT IN (SELECT book_id FROM sold) THEN stock_qty END) AS BIGINT)
                      AS never_sold_stock FROM pub),
stock AS (SELECT CAST(SUM(stock_qty) AS BIGINT) AS s FROM books),
vals AS (
  SELECT 'daily_sales_summary' AS report, 'invoice_count' AS metric,
         CAST((SELECT COUNT(*) FROM sale_headers WHERE sale_date = DATE '2014-08-11') AS DECIMAL(38,4)) AS v,
         FALSE AS money
  UNION ALL SELECT 'daily_sales_summary', 'revenue',
         (SELECT SUM(l.qty * b.sale_price) FROM day_lines l JOIN books b ON l.book_id = b.book_id), TRUE
  UNION ALL SELECT 'supplier_purchase_summary', 'units_purchased', (SELECT SUM(qty) FROM supp_lines), FALSE
  UNION ALL SELECT 'supplier_purchase_summary', 'purchase_cost',
         (SELECT SUM(l.qty * b.purchase_price) FROM supp_lines l JOIN books b ON l.book_id = b.book_id), TRUE
  UNION ALL SELECT 'supplier_purchase_summary', 'title_count', (SELECT COUNT(DISTINCT book_id) FROM supp_lines), FALSE
  UNION ALL SELECT 'yearly_revenue_and_cost', 'revenue',
         (SELECT SUM(l.qty * b.sale_price) FROM s14 l JOIN books b ON l.book_id = b.book_id), TRUE
  UNION ALL SELECT 'yearly_revenue_and_cost', 'purchase_cost',
         (SELECT SUM(l.qty * b.purchase_price) FROM p14 l JOIN books b ON l.book_id = b.book_id), TRUE
  UNION ALL SELECT 'publisher_stock', 'total_stock', (SELECT total_stock FROM pubstock), FALSE
  UNION ALL SELECT 'publisher_stock', 'never_sold_stock', (SELECT never_sold_stock FROM pubstock), FALSE
  UNION ALL SELECT 'publisher_stock', 'units_in_stock', (SELECT total_stock - never_sold_stock FROM pubstock), FALSE
  UNION ALL SELECT 'yearly_stock_after_sales', 'units_purchased', (SELECT SUM(qty) FROM p14), FALSE
  UNION ALL SELECT 'yearly_stock_after_sales', 'units_sold', (SELECT SUM(qty) FROM s14), FALSE
  UNION ALL SELECT 'yearly_stock_after_sales', 'units_in_stock',
         (SELECT stock.s - (SELECT SUM(qty) FROM s14) FROM stock), FALSE)
SELECT report, metric,
       CASE WHEN v > 0 THEN (CASE WHEN money THEN CAST(CAST(v AS DECIMAL(38,2)) AS VARCHAR)
                                  ELSE CAST(CAST(v AS BIGINT) AS VARCHAR) END)
            ELSE '0' END AS value_text
FROM vals
