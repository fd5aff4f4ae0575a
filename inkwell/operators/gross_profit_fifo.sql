WITH sales AS (SELECT DISTINCT d.*, sale_date FROM sale_details d JOIN sale_headers USING (sale_id)),
  buys AS (SELECT DISTINCT d.*, purchase_date FROM purchase_details d JOIN purchase_headers USING (purchase_id)),
  books AS (SELECT DISTINCT * FROM book_catalog),
  prices AS (SELECT DISTINCT * FROM book_price_history),
  sold AS (
    SELECT book_id, sale_date, u, row_number() OVER (PARTITION BY book_id ORDER BY sale_date DESC) AS nr
    FROM (SELECT book_id, sale_date, unnest(range(qty)) AS u FROM sales WHERE book_id IS NOT NULL AND qty > 0)),
  bought AS (
    SELECT book_id, purchase_date, row_number() OVER (PARTITION BY book_id ORDER BY purchase_date DESC) AS nr
    FROM (SELECT book_id, purchase_date, unnest(range(qty)) AS u FROM buys WHERE book_id IS NOT NULL AND qty > 0)),
  units AS (
    SELECT s.book_id, sale_date, coalesce(purchase_date, DATE '2011-01-01') AS purchase_date
    FROM sold s LEFT JOIN books USING (book_id)
      LEFT JOIN bought p ON p.book_id = s.book_id AND p.nr = s.nr + greatest(coalesce(stock_qty, 0), 0)),
  priced AS (
    SELECT u.book_id, sale_date, s.sale_price AS price, c.purchase_price AS cost
    FROM units u ASOF LEFT JOIN prices s ON u.book_id = s.book_id AND u.sale_date >= s.valid_from
      ASOF LEFT JOIN prices c ON u.book_id = c.book_id AND u.purchase_date >= c.valid_from)
SELECT book_id, year(sale_date)::INT AS year, count(*) AS units_sold, count(price + cost) AS valued_units,
  sum(price) FILTER (cost IS NOT NULL) AS revenue, sum(cost) FILTER (price IS NOT NULL) AS cost,
  sum(price - cost) AS gross_profit
FROM priced GROUP BY ALL
