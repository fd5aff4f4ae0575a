-- Supplier list with units and value of all snapshot purchase lines.
WITH lines AS (SELECT DISTINCT d.*, h.supplier_id FROM purchase_details d JOIN purchase_headers h
                 ON d.purchase_id = h.purchase_id),
books AS (SELECT DISTINCT * FROM book_catalog),
tot AS (SELECT l.supplier_id, SUM(COALESCE(l.qty, 0)) AS u, SUM(COALESCE(l.qty * b.purchase_price, 0)) AS a
        FROM lines l LEFT JOIN books b ON l.book_id = b.book_id GROUP BY 1)
SELECT s.*, CAST(t.u AS BIGINT) AS total_units, CAST(t.a AS DECIMAL(38,4)) AS total_amount
FROM supplier_list s LEFT JOIN tot t ON s.supplier_id = t.supplier_id
