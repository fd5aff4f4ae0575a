-- Purchase cost of 2014 at current purchase prices.
WITH p AS (SELECT DISTINCT d.* FROM purchase_details d JOIN purchase_headers h ON d.purchase_id = h.purchase_id
           WHERE year(h.purchase_date) = 2014)
SELECT CAST(SUM(p.qty * b.purchase_price) AS DECIMAL(38,4)) AS purchase_cost
FROM p JOIN (SELECT DISTINCT * FROM book_catalog) b ON p.book_id = b.book_id
