-- Revenue per year at the price in force on the sale date.
WITH lines AS (SELECT DISTINCT d.*, h.sale_date FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id),
priced AS (SELECT l.*, p.sale_price FROM lines l
           ASOF LEFT JOIN (SELECT DISTINCT * FROM book_price_history) p ON l.book_id = p.book_id AND l.sale_date >= p.valid_from)
SELECT y.year, (SUM(qty * sale_price))::DECIMAL(38,4) AS revenue, count(*) FILTER (sale_id IS NOT NULL AND sale_price IS NULL) AS unpriced_lines
FROM (SELECT DISTINCT year(sale_date) AS year FROM sale_headers) y LEFT JOIN priced ON year(sale_date) = y.year
GROUP BY y.year
