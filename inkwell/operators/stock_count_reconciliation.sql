-- Each stock take against the one before it plus the movements between them.
WITH moves AS (
  SELECT d.book_id, h.purchase_date AS day, d.qty FROM (SELECT DISTINCT * FROM purchase_details) d JOIN purchase_headers h ON d.purchase_id = h.purchase_id
  UNION ALL
  SELECT d.book_id, h.sale_date, -d.qty FROM (SELECT DISTINCT * FROM sale_details) d JOIN sale_headers h ON d.sale_id = h.sale_id),
counts AS (SELECT *, lag(counted_on) OVER w AS previous_on, lag(counted_qty) OVER w AS previous_qty
           FROM (SELECT DISTINCT * FROM stock_counts WHERE counted_qty IS NOT NULL) WINDOW w AS (PARTITION BY book_id ORDER BY counted_on))
SELECT c.book_id, counted_on, previous_on, (previous_qty + COALESCE(SUM(m.qty), 0))::BIGINT AS expected_qty, counted_qty,
       (counted_qty - previous_qty - COALESCE(SUM(m.qty), 0))::BIGINT AS difference
FROM counts c LEFT JOIN moves m ON m.book_id = c.book_id AND m.day > previous_on AND m.day <= counted_on
WHERE previous_on IS NOT NULL
GROUP BY c.book_id, counted_on, previous_on, previous_qty, counted_qty
