-- Employees tied for the highest invoice count after the May 2014 refreshes.
WITH s AS (SELECT employee_id, COUNT(DISTINCT sale_id) AS c FROM sale_headers
           WHERE sale_date >= DATE '2014-05-01' AND sale_date < DATE '2014-06-01' GROUP BY 1),
p AS (SELECT employee_id, COUNT(DISTINCT purchase_id) AS c FROM purchase_headers
      WHERE purchase_date >= DATE '2014-05-01' AND purchase_date < DATE '2014-06-01' GROUP BY 1),
st AS (SELECT st.employee_id, st.employee_name, CAST(COALESCE(p.c, s.c) AS BIGINT) AS invoice_count
       FROM staff st LEFT JOIN s ON st.employee_id = s.employee_id LEFT JOIN p ON st.employee_id = p.employee_id)
SELECT * FROM st
WHERE (SELECT MAX(invoice_count) FROM st) IS NULL OR invoice_count = (SELECT MAX(invoice_count) FROM st)
