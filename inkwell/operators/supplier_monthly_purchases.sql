-- Purchase invoices, units and cost per supplier per month.
WITH books AS (SELECT DISTINCT * FROM book_catalog),
lines AS (SELECT DISTINCT d.*, h.supplier_id, h.purchase_date FROM purchase_details d JOIN purchase_headers h
            ON d.purchase_id = h.purchase_id),
v AS (SELECT l.supplier_id, date_trunc('month', l.purchase_date) AS month, SUM(l.qty) AS units,
             SUM(l.qty * b.purchase_price) AS cost
      FROM lines l LEFT JOIN books b ON l.book_id = b.book_id GROUP BY 1, 2),
c AS (SELECT supplier_id, date_trunc('month', purchase_date) AS month, COUNT(DISTINCT purchase_id) AS n
      FROM purchase_headers GROUP BY 1, 2)
SELECT c.supplier_id, CAST(c.month AS DATE) AS month, CAST(c.n AS BIGINT) AS invoice_count,
       CAST(v.units AS BIGINT) AS units, CAST(v.cost AS DECIMAL(38,4)) AS purchase_cost
FROM c LEFT JOIN v ON c.supplier_id IS NOT DISTINCT FROM v.supplier_id AND c.month = v.month
