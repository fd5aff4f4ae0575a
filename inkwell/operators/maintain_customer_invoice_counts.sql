-- Invoices per customer recomputed from the headers after the feed.
WITH feed AS (SELECT DISTINCT * FROM sale_header_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY change_id DESC, sign DESC) AS rn
                        FROM feed) WHERE rn = 1),
after AS (SELECT s.customer_id FROM sale_headers s WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.sale_id = s.sale_id)
          UNION ALL SELECT customer_id FROM last WHERE sign = 1),
touched AS (SELECT customer_id FROM sale_headers UNION SELECT customer_id FROM feed),
n AS (SELECT customer_id, COUNT(*) AS c FROM after GROUP BY 1)
SELECT a.*, CAST(CASE WHEN a.customer_id IN (SELECT customer_id FROM touched WHERE customer_id IS NOT NULL)
                      THEN COALESCE(n.c, 0) END AS BIGINT) AS invoice_count
FROM customer_accounts a LEFT JOIN n ON a.customer_id = n.customer_id
