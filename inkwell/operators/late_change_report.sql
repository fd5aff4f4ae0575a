-- Per commit day, distinct feed rows and those that arrived after a later commit.
WITH pos AS (SELECT *, row_number() OVER () AS p FROM sale_detail_changes),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id, sign ORDER BY p) AS k FROM pos)
           WHERE k = 1),
flagged AS (SELECT change_ts, MAX(change_ts) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS prior FROM firsts)
SELECT CAST(change_ts AS DATE) AS change_day, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(CASE WHEN change_ts < prior THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM flagged GROUP BY 1
