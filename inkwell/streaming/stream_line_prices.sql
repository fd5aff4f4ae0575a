-- Every new line image of the feed with its book's current sale price.
SELECT f.sale_id, f.line_no, f.book_id, f.qty, f.change_id, b.sale_price AS unit_price
FROM (SELECT DISTINCT * FROM sale_detail_changes) f
LEFT JOIN (SELECT DISTINCT book_id, sale_price FROM book_catalog) b ON f.book_id = b.book_id
WHERE f.sign = 1
