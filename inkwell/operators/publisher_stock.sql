-- Stock of publisher PUB-009: total, never-sold titles, and the difference.
WITH books AS (SELECT DISTINCT * FROM book_catalog
               WHERE publisher_id = 'PUB-009' AND publisher_id IN (SELECT publisher_id FROM publisher_list)),
sold AS (SELECT DISTINCT d.book_id FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
         WHERE d.book_id IS NOT NULL),
t AS (SELECT CAST(SUM(stock_qty) AS BIGINT) AS total_stock,
             CAST(SUM(CASE WHEN book_id NOT IN (SELECT book_id FROM sold) THEN stock_qty END) AS BIGINT)
               AS never_sold_stock
      FROM books)
SELECT total_stock, never_sold_stock, total_stock - never_sold_stock AS units_in_stock FROM t
