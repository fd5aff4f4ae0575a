-- Ids of staff and customers born on a day, the top employees of 2014 and the books without a sale since 2015.
WITH lines AS (SELECT DISTINCT d.*, h.employee_id, h.sale_date FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id),
winners AS (SELECT l.employee_id FROM lines l LEFT JOIN (SELECT DISTINCT * FROM book_catalog) b ON l.book_id = b.book_id
            WHERE year(sale_date) = 2014 GROUP BY l.employee_id
            ORDER BY SUM(l.qty * b.sale_price) DESC NULLS LAST, l.employee_id NULLS LAST LIMIT 4)
SELECT 'employees_born_on' AS report, employee_id AS entity_id FROM staff WHERE birth_date = DATE '1990-09-11'
UNION ALL SELECT 'top_employees_by_revenue', employee_id FROM staff WHERE employee_id IN (FROM winners)
UNION ALL SELECT 'customers_born_on', customer_id::VARCHAR FROM customer_accounts WHERE birth_date = DATE '2001-05-17'
UNION ALL SELECT DISTINCT 'stale_books', book_id FROM book_catalog b
  WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.book_id = b.book_id AND year(l.sale_date) >= 2015)
