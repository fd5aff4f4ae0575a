-- Stale books under NOT IN: a recent line with a NULL book_id empties the list.
SELECT DISTINCT b.* FROM book_catalog b
WHERE b.book_id NOT IN (
  SELECT d.book_id FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
  WHERE h.sale_date >= DATE '2015-01-01')
