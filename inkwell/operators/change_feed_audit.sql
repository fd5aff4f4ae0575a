-- Images of each feed by whether they fit the row that they find; the snapshot's row is image -1.
SELECT feed, verdict, count(*) AS images FROM (
  SELECT 'sale_header_changes' AS feed, CASE WHEN sign = 1 THEN CASE WHEN last_sign = 1 THEN 'exists' ELSE 'ok' END
         WHEN last_sign IS NULL OR last_sign = -1 THEN 'missing' WHEN last_image IS DISTINCT FROM image THEN 'different' ELSE 'ok' END AS verdict
  FROM (SELECT *, lag(sign) OVER w AS last_sign, lag(image) OVER w AS last_image
        FROM (SELECT DISTINCT sale_id, s::VARCHAR AS image, 1 AS sign, -1 AS change_id FROM sale_headers s
              UNION ALL SELECT DISTINCT sale_id, (SELECT s FROM (SELECT f.* EXCLUDE (sign, change_id, change_ts)) s)::VARCHAR, sign, change_id FROM sale_header_changes f)
        WINDOW w AS (PARTITION BY sale_id ORDER BY change_id, sign))
  WHERE change_id >= 0
  UNION ALL
  SELECT 'sale_detail_changes' AS feed, CASE WHEN sign = 1 THEN CASE WHEN last_sign = 1 THEN 'exists' ELSE 'ok' END
         WHEN last_sign IS NULL OR last_sign = -1 THEN 'missing' WHEN last_image IS DISTINCT FROM image THEN 'different' ELSE 'ok' END AS verdict
  FROM (SELECT *, lag(sign) OVER w AS last_sign, lag(image) OVER w AS last_image
        FROM (SELECT DISTINCT sale_id, line_no, s::VARCHAR AS image, 1 AS sign, -1 AS change_id FROM sale_details s
              UNION ALL SELECT DISTINCT sale_id, line_no, (SELECT s FROM (SELECT f.* EXCLUDE (sign, change_id, change_ts)) s)::VARCHAR, sign, change_id FROM sale_detail_changes f)
        WINDOW w AS (PARTITION BY sale_id, line_no ORDER BY change_id, sign))
  WHERE change_id >= 0
  UNION ALL
  SELECT 'purchase_detail_changes' AS feed, CASE WHEN sign = 1 THEN CASE WHEN last_sign = 1 THEN 'exists' ELSE 'ok' END
         WHEN last_sign IS NULL OR last_sign = -1 THEN 'missing' WHEN last_image IS DISTINCT FROM image THEN 'different' ELSE 'ok' END AS verdict
  FROM (SELECT *, lag(sign) OVER w AS last_sign, lag(image) OVER w AS last_image
        FROM (SELECT DISTINCT purchase_id, line_no, s::VARCHAR AS image, 1 AS sign, -1 AS change_id FROM purchase_details s
              UNION ALL SELECT DISTINCT purchase_id, line_no, (SELECT s FROM (SELECT f.* EXCLUDE (sign, change_id, change_ts)) s)::VARCHAR, sign, change_id FROM purchase_detail_changes f)
        WINDOW w AS (PARTITION BY purchase_id, line_no ORDER BY change_id, sign))
  WHERE change_id >= 0)
GROUP BY feed, verdict
