WITH moves AS (
    SELECT book_id, -sign * coalesce(qty, 0) AS moved FROM (SELECT DISTINCT * FROM sale_detail_changes)
    UNION ALL SELECT book_id, sign * coalesce(qty, 0) FROM (SELECT DISTINCT * FROM purchase_detail_changes))
SELECT b.book_id, (any_value(stock_qty) + coalesce(sum(moved), 0))::BIGINT AS stock_qty
FROM (SELECT DISTINCT * FROM book_catalog) b LEFT JOIN moves USING (book_id) GROUP BY b.book_id
