-- Invoices on 2014-08-11 and their revenue at current sale prices.
WITH lines AS (
  SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
  WHERE h.sale_date = DATE '2014-08-11'),
books AS (SELECT DISTINCT * FROM book_catalog)
SELECT
  (SELECT CAST(COUNT(*) AS BIGINT) FROM sale_headers WHERE sale_date = DATE '2014-08-11') AS invoice_count,
  (SELECT CAST(SUM(l.qty * b.sale_price) AS DECIMAL(38,4)) FROM lines l JOIN books b ON l.book_id = b.book_id)
    AS revenue
