WITH sales AS (SELECT DISTINCT d.*, sale_date FROM sale_details d JOIN sale_headers USING (sale_id)),
  buys AS (SELECT DISTINCT d.*, purchase_date FROM purchase_details d JOIN purchase_headers USING (purchase_id)),
  books AS (SELECT DISTINCT * FROM book_catalog),
  months AS (SELECT unnest(range(DATE '2011-01-01', DATE '2016-07-01', INTERVAL 1 MONTH))::DATE AS month),
  moves AS (
    SELECT book_id, sale_date AS day, 0 AS bought, coalesce(qty, 0) AS sold FROM sales
    UNION ALL SELECT book_id, purchase_date, coalesce(qty, 0), 0 FROM buys),
  monthly AS (SELECT book_id, date_trunc('month', day)::DATE AS month, sum(bought) AS bought, sum(sold) AS sold FROM moves GROUP BY ALL)
SELECT b.book_id, m.month,
  coalesce(sum(x.bought) FILTER (x.month = m.month), 0)::BIGINT AS units_purchased,
  coalesce(sum(x.sold) FILTER (x.month = m.month), 0)::BIGINT AS units_sold,
  (any_value(b.stock_qty) - coalesce(sum(x.bought - x.sold) FILTER (x.month > m.month), 0))::BIGINT AS closing_stock
FROM books b CROSS JOIN months m LEFT JOIN monthly x ON x.book_id = b.book_id AND x.month >= m.month
GROUP BY b.book_id, m.month
