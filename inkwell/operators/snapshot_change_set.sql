-- Signed images turning the distinct sales lines into the lines after the feed.
WITH feed AS (SELECT DISTINCT * FROM sale_detail_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id, line_no
                                                    ORDER BY change_id DESC, sign DESC) AS rn FROM feed)
         WHERE rn = 1),
before AS (SELECT DISTINCT * FROM sale_details),
after AS (SELECT s.* FROM before s
          WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.sale_id = s.sale_id AND l.line_no = s.line_no)
          UNION ALL SELECT sale_id, line_no, book_id, qty FROM last WHERE sign = 1)
SELECT *, 1 AS sign FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL
SELECT *, -1 AS sign FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
