-- Distinct sales invoices and revenue per employee per month.
WITH books AS (SELECT DISTINCT * FROM book_catalog),
lines AS (SELECT DISTINCT d.*, h.employee_id, h.sale_date FROM sale_details d JOIN sale_headers h
            ON d.sale_id = h.sale_id),
rev AS (SELECT l.employee_id, date_trunc('month', l.sale_date) AS month, SUM(l.qty * b.sale_price) AS revenue
        FROM lines l LEFT JOIN books b ON l.book_id = b.book_id GROUP BY 1, 2),
cnt AS (SELECT employee_id, date_trunc('month', sale_date) AS month, COUNT(DISTINCT sale_id) AS n
        FROM sale_headers GROUP BY 1, 2)
SELECT c.employee_id, CAST(c.month AS DATE) AS month, CAST(c.n AS BIGINT) AS invoice_count,
       CAST(r.revenue AS DECIMAL(38,4)) AS revenue
FROM cnt c LEFT JOIN rev r ON c.employee_id IS NOT DISTINCT FROM r.employee_id AND c.month = r.month
