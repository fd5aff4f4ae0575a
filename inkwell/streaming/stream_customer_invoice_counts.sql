-- Net invoices per customer over snapshot headers (+1) and header feed images.
SELECT customer_id, CAST(SUM(sign) AS BIGINT) AS invoice_count FROM (
  SELECT customer_id, 1 AS sign FROM sale_headers
  UNION ALL SELECT customer_id, sign FROM (SELECT DISTINCT * FROM sale_header_changes))
WHERE customer_id IS NOT NULL GROUP BY customer_id
