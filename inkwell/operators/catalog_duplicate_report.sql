-- Books on more than one catalog row.
SELECT book_id, CAST(COUNT(*) AS BIGINT) AS copies FROM book_catalog GROUP BY book_id HAVING COUNT(*) > 1
