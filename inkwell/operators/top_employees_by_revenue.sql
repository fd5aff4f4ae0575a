-- Staff rows of the four employees with most sales revenue in 2014.
WITH lines AS (SELECT DISTINCT d.*, h.employee_id FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
               WHERE year(h.sale_date) = 2014),
rev AS (SELECT l.employee_id, SUM(l.qty * b.sale_price) AS revenue
        FROM lines l LEFT JOIN (SELECT DISTINCT * FROM book_catalog) b ON l.book_id = b.book_id
        GROUP BY l.employee_id),
winners AS (SELECT employee_id FROM rev ORDER BY revenue DESC NULLS LAST, employee_id ASC NULLS LAST LIMIT 4)
SELECT * FROM staff WHERE employee_id IN (SELECT employee_id FROM winners)
