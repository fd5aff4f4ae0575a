-- Supplier totals recomputed from the purchase lines after the change feed.
WITH feed AS (SELECT DISTINCT * FROM purchase_detail_changes),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id, line_no
                                                    ORDER BY change_id DESC, sign DESC) AS rn FROM feed)
         WHERE rn = 1),
snap AS (SELECT DISTINCT * FROM purchase_details),
after AS (SELECT s.* FROM snap s
          WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.purchase_id = s.purchase_id AND l.line_no = s.line_no)
          UNION ALL SELECT purchase_id, line_no, book_id, qty FROM last WHERE sign = 1),
books AS (SELECT DISTINCT * FROM book_catalog),
touched AS (SELECT DISTINCT h.supplier_id FROM (SELECT purchase_id FROM snap UNION ALL SELECT purchase_id FROM feed) x
            JOIN purchase_headers h ON x.purchase_id = h.purchase_id),
tot AS (SELECT h.supplier_id, SUM(COALESCE(a.qty, 0)) AS u, SUM(COALESCE(a.qty * b.purchase_price, 0)) AS v
        FROM after a JOIN purchase_headers h ON a.purchase_id = h.purchase_id
        LEFT JOIN books b ON a.book_id = b.book_id GROUP BY 1)
SELECT s.*,
       CAST(CASE WHEN s.supplier_id IN (SELECT supplier_id FROM touched) THEN COALESCE(t.u, 0) END AS BIGINT)
         AS total_units,
       CAST(CASE WHEN s.supplier_id IN (SELECT supplier_id FROM touched) THEN COALESCE(t.v, 0) END AS DECIMAL(38,4))
         AS total_amount
FROM supplier_list s LEFT JOIN tot t ON s.supplier_id = t.supplier_id
