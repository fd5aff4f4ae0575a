-- One row per problem found on a distinct sales line.
WITH l AS (SELECT DISTINCT * FROM sale_details)
SELECT sale_id, line_no, book_id, qty, 'no_invoice' AS reason FROM l
  WHERE sale_id NOT IN (SELECT sale_id FROM sale_headers)
UNION ALL
SELECT sale_id, line_no, book_id, qty, 'no_book' FROM l
  WHERE book_id IS NULL OR book_id NOT IN (SELECT book_id FROM book_catalog)
UNION ALL
SELECT sale_id, line_no, book_id, qty, 'bad_qty' FROM l WHERE qty IS NULL OR qty <= 0
