-- One row per problem found on a distinct purchase line.
WITH l AS (SELECT DISTINCT * FROM purchase_details)
SELECT purchase_id, line_no, book_id, qty, 'no_invoice' AS reason FROM l
  WHERE purchase_id NOT IN (SELECT purchase_id FROM purchase_headers)
UNION ALL
SELECT purchase_id, line_no, book_id, qty, 'no_book' FROM l
  WHERE book_id IS NULL OR book_id NOT IN (SELECT book_id FROM book_catalog)
UNION ALL
SELECT purchase_id, line_no, book_id, qty, 'bad_qty' FROM l WHERE qty IS NULL OR qty <= 0
UNION ALL
SELECT l.purchase_id, l.line_no, l.book_id, l.qty, 'no_supplier' FROM l JOIN purchase_headers h
  ON l.purchase_id = h.purchase_id
  WHERE h.supplier_id IS NULL OR h.supplier_id NOT IN (SELECT supplier_id FROM supplier_list)
