-- The four employees with most sales revenue in every year.
WITH books AS (SELECT DISTINCT * FROM book_catalog),
lines AS (SELECT DISTINCT d.*, h.employee_id, h.sale_date FROM sale_details d JOIN sale_headers h
            ON d.sale_id = h.sale_id WHERE h.employee_id IS NOT NULL),
rev AS (SELECT year(l.sale_date) AS year, l.employee_id, SUM(l.qty * b.sale_price) AS revenue
        FROM lines l LEFT JOIN books b ON l.book_id = b.book_id GROUP BY 1, 2),
r AS (SELECT year, row_number() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST, employee_id) AS rank,
             employee_id, revenue FROM rev)
SELECT CAST(r.year AS INTEGER) AS year, CAST(r.rank AS INTEGER) AS rank, r.employee_id, s.employee_name,
       CAST(r.revenue AS DECIMAL(38,4)) AS revenue
FROM r LEFT JOIN staff s ON r.employee_id = s.employee_id
WHERE r.rank <= 4
