-- Staff with the number of distinct sales invoices they issued in May 2014.
WITH n AS (SELECT employee_id, COUNT(DISTINCT sale_id) AS c FROM sale_headers
           WHERE sale_date >= DATE '2014-05-01' AND sale_date < DATE '2014-06-01' GROUP BY 1)
SELECT s.*, CAST(n.c AS BIGINT) AS invoice_count FROM staff s LEFT JOIN n ON s.employee_id = n.employee_id
