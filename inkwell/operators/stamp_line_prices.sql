-- Sales lines after the feed, lines from the feed stamped with the current sale price.
WITH feed AS (SELECT DISTINCT * FROM sale_detail_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id, line_no
                                                    ORDER BY change_id DESC, sign DESC) AS rn FROM feed)
         WHERE rn = 1),
snap AS (SELECT DISTINCT * FROM sale_details),
books AS (SELECT DISTINCT * FROM book_catalog)
SELECT s.*, CAST(NULL AS DECIMAL(19,4)) AS unit_price FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.sale_id = s.sale_id AND l.line_no = s.line_no)
UNION ALL
SELECT l.sale_id, l.line_no, l.book_id, l.qty, b.sale_price AS unit_price
FROM last l LEFT JOIN books b ON l.book_id = b.book_id WHERE l.sign = 1
