-- Staff with distinct sales plus purchase invoices of May 2014.
WITH s AS (SELECT employee_id, COUNT(DISTINCT sale_id) AS c FROM sale_headers
           WHERE sale_date >= DATE '2014-05-01' AND sale_date < DATE '2014-06-01' GROUP BY 1),
p AS (SELECT employee_id, COUNT(DISTINCT purchase_id) AS c FROM purchase_headers
      WHERE purchase_date >= DATE '2014-05-01' AND purchase_date < DATE '2014-06-01' GROUP BY 1)
SELECT st.*, CAST(CASE WHEN s.c IS NULL AND p.c IS NULL THEN NULL ELSE COALESCE(s.c, 0) + COALESCE(p.c, 0) END
                  AS BIGINT) AS invoice_count
FROM staff st LEFT JOIN s ON st.employee_id = s.employee_id LEFT JOIN p ON st.employee_id = p.employee_id
