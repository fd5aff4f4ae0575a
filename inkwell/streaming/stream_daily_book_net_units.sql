-- Net units changed per commit day and book.
SELECT CAST(change_ts AS DATE) AS change_day, book_id, CAST(SUM(sign * COALESCE(qty, 0)) AS BIGINT) AS net_units
FROM (SELECT DISTINCT * FROM sale_detail_changes) WHERE book_id IS NOT NULL GROUP BY 1, 2
