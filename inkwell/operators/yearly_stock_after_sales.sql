-- Units bought and sold in 2014; current stock minus sold.
WITH p AS (SELECT CAST(SUM(qty) AS BIGINT) AS u FROM (
    SELECT DISTINCT d.* FROM purchase_details d JOIN purchase_headers h ON d.purchase_id = h.purchase_id
    WHERE year(h.purchase_date) = 2014)),
s AS (SELECT CAST(SUM(qty) AS BIGINT) AS u FROM (
    SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
    WHERE year(h.sale_date) = 2014)),
k AS (SELECT CAST(SUM(stock_qty) AS BIGINT) AS u FROM (SELECT DISTINCT * FROM book_catalog))
SELECT p.u AS units_purchased, s.u AS units_sold, k.u - s.u AS units_in_stock FROM p, s, k
