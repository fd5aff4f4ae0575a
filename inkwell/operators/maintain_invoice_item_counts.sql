-- Headers after their feed, with units on their lines after the line feed.
WITH hf AS (SELECT DISTINCT * FROM sale_header_changes),
hl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY change_id DESC, sign DESC) AS rn
                      FROM hf) WHERE rn = 1),
headers AS (SELECT s.* FROM sale_headers s WHERE NOT EXISTS (SELECT 1 FROM hl WHERE hl.sale_id = s.sale_id)
            UNION ALL SELECT sale_id, employee_id, customer_id, sale_date, created_at, channel FROM hl WHERE sign = 1),
lf AS (SELECT DISTINCT * FROM sale_detail_changes),
ll AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id, line_no
                                                  ORDER BY change_id DESC, sign DESC) AS rn FROM lf) WHERE rn = 1),
snap AS (SELECT DISTINCT * FROM sale_details),
lines AS (SELECT s.* FROM snap s WHERE NOT EXISTS (SELECT 1 FROM ll WHERE ll.sale_id = s.sale_id
                                                   AND ll.line_no = s.line_no)
          UNION ALL SELECT sale_id, line_no, book_id, qty FROM ll WHERE sign = 1),
touched AS (SELECT sale_id FROM snap UNION SELECT sale_id FROM lf),
n AS (SELECT sale_id, SUM(COALESCE(qty, 0)) AS u FROM lines GROUP BY 1)
SELECT h.*, CAST(CASE WHEN h.sale_id IN (SELECT sale_id FROM touched) THEN COALESCE(n.u, 0) END AS BIGINT)
       AS item_count
FROM headers h LEFT JOIN n ON h.sale_id = n.sale_id
