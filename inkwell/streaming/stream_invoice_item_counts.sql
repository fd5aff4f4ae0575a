-- Units per invoice touched by the line feed, after the feed is applied.
WITH feed AS (SELECT DISTINCT * FROM sale_detail_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id, line_no
                                                    ORDER BY change_id DESC, sign DESC) AS rn FROM feed)
         WHERE rn = 1),
snap AS (SELECT DISTINCT * FROM sale_details),
after AS (SELECT s.* FROM snap s
          WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.sale_id = s.sale_id AND l.line_no = s.line_no)
          UNION ALL SELECT sale_id, line_no, book_id, qty FROM last WHERE sign = 1)
SELECT t.sale_id, CAST(COALESCE(SUM(COALESCE(a.qty, 0)), 0) AS BIGINT) AS item_count
FROM (SELECT DISTINCT sale_id FROM feed) t LEFT JOIN after a ON a.sale_id = t.sale_id
GROUP BY t.sale_id
