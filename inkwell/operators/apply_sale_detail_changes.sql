-- Sales lines after the change feed: each touched key ends as its last image.
WITH feed AS (SELECT DISTINCT * FROM sale_detail_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id, line_no
                                                    ORDER BY change_id DESC, sign DESC) AS rn FROM feed)
         WHERE rn = 1),
snap AS (SELECT DISTINCT * FROM sale_details)
SELECT s.* FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.sale_id = s.sale_id AND l.line_no = s.line_no)
UNION ALL
SELECT sale_id, line_no, book_id, qty FROM last WHERE sign = 1
