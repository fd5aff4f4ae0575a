-- Purchase lines after the change feed.
WITH feed AS (SELECT DISTINCT * FROM purchase_detail_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id, line_no
                                                    ORDER BY change_id DESC, sign DESC) AS rn FROM feed)
         WHERE rn = 1),
snap AS (SELECT DISTINCT * FROM purchase_details)
SELECT s.* FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.purchase_id = s.purchase_id AND l.line_no = s.line_no)
UNION ALL
SELECT purchase_id, line_no, book_id, qty FROM last WHERE sign = 1
