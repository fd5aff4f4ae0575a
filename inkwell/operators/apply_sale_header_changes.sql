-- Sales headers after the change feed.
WITH feed AS (SELECT DISTINCT * FROM sale_header_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY change_id DESC, sign DESC) AS rn
                        FROM feed) WHERE rn = 1)
SELECT s.* FROM sale_headers s WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.sale_id = s.sale_id)
UNION ALL
SELECT sale_id, employee_id, customer_id, sale_date, created_at, channel FROM last WHERE sign = 1
