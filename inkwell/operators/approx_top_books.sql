-- The twenty books on most distinct sales lines, ties by book_id.
SELECT book_id, CAST(COUNT(*) AS BIGINT) AS lines FROM (SELECT DISTINCT * FROM sale_details)
WHERE book_id IS NOT NULL GROUP BY book_id ORDER BY lines DESC, book_id LIMIT 20
