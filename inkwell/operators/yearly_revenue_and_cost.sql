-- Sales revenue and purchase cost of 2014 at current prices.
WITH books AS (SELECT DISTINCT * FROM book_catalog),
s AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
      WHERE year(h.sale_date) = 2014),
p AS (SELECT DISTINCT d.* FROM purchase_details d JOIN purchase_headers h ON d.purchase_id = h.purchase_id
      WHERE year(h.purchase_date) = 2014)
SELECT
  (SELECT CAST(SUM(s.qty * b.sale_price) AS DECIMAL(38,4)) FROM s JOIN books b ON s.book_id = b.book_id) AS revenue,
  (SELECT CAST(SUM(p.qty * b.purchase_price) AS DECIMAL(38,4)) FROM p JOIN books b ON p.book_id = b.book_id)
    AS purchase_cost
