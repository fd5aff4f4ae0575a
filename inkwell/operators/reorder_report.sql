-- Books with less than 30 days of stock: units for 90 days, and the last supplier.
WITH lines AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
               WHERE h.sale_date >= DATE '2016-07-01' - 90 AND h.sale_date < DATE '2016-07-01'),
b AS (SELECT DISTINCT b.book_id, b.stock_qty, b.purchase_price, (SELECT SUM(qty) FROM lines l WHERE l.book_id = b.book_id) AS units
      FROM book_catalog b),
bought AS (SELECT d.book_id, h.supplier_id, row_number() OVER (PARTITION BY d.book_id ORDER BY h.purchase_date DESC, h.purchase_id DESC) AS place
           FROM purchase_details d JOIN purchase_headers h ON d.purchase_id = h.purchase_id WHERE h.supplier_id IS NOT NULL)
SELECT b.book_id, s.supplier_id, (units - greatest(stock_qty, 0))::BIGINT AS order_qty,
       ((units - greatest(stock_qty, 0))::BIGINT * purchase_price)::DECIMAL(38,4) AS order_cost
FROM b LEFT JOIN bought s ON s.book_id = b.book_id AND s.place = 1
WHERE units > 0 AND stock_qty * 3 < units
