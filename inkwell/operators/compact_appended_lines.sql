SELECT sale_id, line_no, book_id, qty FROM sale_details
UNION ALL
SELECT sale_id, line_no, book_id, qty FROM (SELECT DISTINCT * FROM sale_detail_changes WHERE sign = 1)
WHERE change_id NOT IN (SELECT change_id FROM sale_detail_changes WHERE sign = -1)
