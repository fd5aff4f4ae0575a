-- Inserts, updates and deletes per feed and commit hour.
WITH c AS (
  SELECT 'sale_header_changes' AS feed, change_id, MAX(sign) AS hi, MIN(sign) AS lo, MIN(change_ts) AS ts
  FROM (SELECT DISTINCT * FROM sale_header_changes) GROUP BY change_id
  UNION ALL
  SELECT 'sale_detail_changes', change_id, MAX(sign), MIN(sign), MIN(change_ts)
  FROM (SELECT DISTINCT * FROM sale_detail_changes) GROUP BY change_id
  UNION ALL
  SELECT 'purchase_detail_changes', change_id, MAX(sign), MIN(sign), MIN(change_ts)
  FROM (SELECT DISTINCT * FROM purchase_detail_changes) GROUP BY change_id)
SELECT feed, date_trunc('hour', ts) AS hour,
       CAST(SUM(CASE WHEN lo = 1 THEN 1 ELSE 0 END) AS BIGINT) AS inserts,
       CAST(SUM(CASE WHEN lo = -1 AND hi = 1 THEN 1 ELSE 0 END) AS BIGINT) AS updates,
       CAST(SUM(CASE WHEN hi = -1 THEN 1 ELSE 0 END) AS BIGINT) AS deletes
FROM c GROUP BY 1, 2
