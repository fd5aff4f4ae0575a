-- Absolute purchase totals per supplier over snapshot lines (+1) and feed images.
WITH imgs AS (SELECT purchase_id, book_id, qty, 1 AS sign FROM (SELECT DISTINCT * FROM purchase_details)
              UNION ALL
              SELECT purchase_id, book_id, qty, sign FROM (SELECT DISTINCT * FROM purchase_detail_changes)),
books AS (SELECT DISTINCT * FROM book_catalog)
SELECT h.supplier_id, CAST(SUM(i.sign * COALESCE(i.qty, 0)) AS BIGINT) AS total_units,
       CAST(SUM(COALESCE(i.sign * i.qty * b.purchase_price, 0)) AS DECIMAL(38,4)) AS total_amount
FROM imgs i JOIN purchase_headers h ON i.purchase_id = h.purchase_id
LEFT JOIN books b ON i.book_id = b.book_id
WHERE h.supplier_id IS NOT NULL
GROUP BY h.supplier_id
