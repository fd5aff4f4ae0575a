-- Units sold and revenue per publisher per year.
WITH books AS (SELECT DISTINCT * FROM book_catalog),
lines AS (SELECT DISTINCT d.*, h.sale_date FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id),
agg AS (SELECT b.publisher_id, year(l.sale_date) AS year, SUM(l.qty) AS units, SUM(l.qty * b.sale_price) AS revenue
        FROM lines l LEFT JOIN books b ON l.book_id = b.book_id GROUP BY 1, 2)
SELECT a.publisher_id, p.publisher_name, CAST(a.year AS INTEGER) AS year, CAST(a.units AS BIGINT) AS units,
       CAST(a.revenue AS DECIMAL(38,4)) AS revenue
FROM agg a LEFT JOIN publisher_list p ON a.publisher_id = p.publisher_id
