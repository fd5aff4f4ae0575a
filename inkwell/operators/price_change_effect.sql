WITH sales AS (SELECT DISTINCT d.*, sale_date FROM sale_details d JOIN sale_headers USING (sale_id)),
  entries AS (
    SELECT book_id, valid_from, lag(sale_price) OVER (PARTITION BY book_id ORDER BY valid_from) AS old_price, sale_price AS new_price
    FROM (SELECT DISTINCT * FROM book_price_history))
SELECT e.book_id, valid_from, old_price, new_price,
  coalesce(sum(qty) FILTER (sale_date < valid_from), 0)::BIGINT AS units_before,
  coalesce(sum(qty) FILTER (sale_date >= valid_from), 0)::BIGINT AS units_after
FROM entries e LEFT JOIN sales s ON s.book_id = e.book_id AND sale_date BETWEEN valid_from - 90 AND valid_from + 89
WHERE old_price <> new_price AND valid_from BETWEEN DATE '2011-01-01' + 90 AND DATE '2016-07-01' - 90
GROUP BY ALL
