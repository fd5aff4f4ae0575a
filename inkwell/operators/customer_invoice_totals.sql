-- Customers with their invoice count and the value of their invoices' lines.
WITH books AS (SELECT DISTINCT * FROM book_catalog),
lines AS (SELECT DISTINCT d.*, h.customer_id FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id),
v AS (SELECT l.customer_id, SUM(l.qty * b.sale_price) AS total FROM lines l JOIN books b ON l.book_id = b.book_id
      GROUP BY 1),
n AS (SELECT customer_id, COUNT(*) AS c FROM sale_headers GROUP BY 1)
SELECT a.*, CAST(n.c AS BIGINT) AS invoice_count, CAST(v.total AS DECIMAL(38,4)) AS invoice_total
FROM customer_accounts a LEFT JOIN n ON a.customer_id = n.customer_id LEFT JOIN v ON a.customer_id = v.customer_id
