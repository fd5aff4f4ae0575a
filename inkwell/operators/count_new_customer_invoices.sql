-- Invoices per customer: snapshot plus inserted invoices only.
WITH feed AS (SELECT DISTINCT * FROM sale_header_changes),
ins AS (SELECT * FROM feed f WHERE sign = 1
        AND NOT EXISTS (SELECT 1 FROM feed o WHERE o.change_id = f.change_id AND o.sign = -1)),
n AS (SELECT customer_id, COUNT(*) AS c FROM (SELECT customer_id FROM sale_headers UNION ALL
                                                 SELECT customer_id FROM ins)
      WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT a.*, CAST(n.c AS BIGINT) AS invoice_count FROM customer_accounts a LEFT JOIN n ON a.customer_id = n.customer_id
