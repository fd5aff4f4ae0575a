-- One row per catalog book and failed check.
WITH b AS (SELECT DISTINCT * FROM book_catalog)
SELECT book_id, 'no_purchase_price' AS issue FROM b WHERE purchase_price IS NULL
UNION ALL SELECT book_id, 'no_sale_price' FROM b WHERE sale_price IS NULL
UNION ALL SELECT book_id, 'no_stock' FROM b WHERE stock_qty IS NULL
UNION ALL SELECT book_id, 'negative_stock' FROM b WHERE stock_qty < 0
UNION ALL SELECT book_id, 'unknown_publisher' FROM b
  WHERE publisher_id IS NULL OR publisher_id NOT IN (SELECT publisher_id FROM publisher_list)
