WITH sales AS (SELECT DISTINCT d.*, sale_date FROM sale_details d JOIN sale_headers USING (sale_id)),
  books AS (SELECT DISTINCT * FROM book_catalog),
  earned AS (
    SELECT b.book_id, sum(qty * sale_price) AS revenue
    FROM books b LEFT JOIN sales s ON s.book_id = b.book_id AND sale_date >= DATE '2015-07-01' AND sale_date < DATE '2016-07-01'
    GROUP BY b.book_id),
  ranked AS (
    SELECT book_id, revenue, sum(revenue) OVER (ORDER BY revenue DESC, book_id ROWS UNBOUNDED PRECEDING) - revenue AS before,
      sum(revenue) OVER () AS total
    FROM earned WHERE revenue > 0)
SELECT e.book_id, e.revenue,
  CASE WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM earned e LEFT JOIN ranked r USING (book_id)
