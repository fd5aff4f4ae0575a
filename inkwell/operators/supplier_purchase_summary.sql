-- All-time units, cost and distinct titles bought from supplier NCC0000001.
WITH lines AS (
  SELECT DISTINCT d.* FROM purchase_details d JOIN purchase_headers h ON d.purchase_id = h.purchase_id
  WHERE h.supplier_id = 'NCC0000001'),
books AS (SELECT DISTINCT * FROM book_catalog)
SELECT CAST(SUM(l.qty) AS BIGINT) AS units_purchased,
       CAST(SUM(l.qty * b.purchase_price) AS DECIMAL(38,4)) AS purchase_cost,
       CAST(COUNT(DISTINCT l.book_id) AS BIGINT) AS title_count
FROM lines l LEFT JOIN books b ON l.book_id = b.book_id
