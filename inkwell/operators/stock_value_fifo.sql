-- Stock valued unit by unit: every unit bought is a row, the latest are still there.
WITH bought AS (SELECT d.book_id, h.purchase_date, d.qty FROM (SELECT DISTINCT * FROM purchase_details WHERE qty > 0) d
                JOIN purchase_headers h ON d.purchase_id = h.purchase_id),
units AS (SELECT book_id, purchase_date, unnest(range(qty)) AS unit FROM bought),
ranked AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY purchase_date DESC) AS place FROM units),
stocked AS (SELECT DISTINCT book_id, stock_qty FROM book_catalog WHERE stock_qty > 0),
taken AS (SELECT r.* FROM ranked r JOIN stocked s ON r.book_id = s.book_id AND r.place <= s.stock_qty),
priced AS (SELECT t.book_id, p.purchase_price FROM taken t
           ASOF JOIN (SELECT DISTINCT * FROM book_price_history) p ON t.book_id = p.book_id AND t.purchase_date >= p.valid_from)
SELECT s.book_id, s.stock_qty, count(purchase_price) AS valued_units, SUM(purchase_price)::DECIMAL(38,4) AS stock_value
FROM stocked s LEFT JOIN priced p ON s.book_id = p.book_id GROUP BY s.book_id, s.stock_qty
