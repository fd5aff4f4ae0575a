-- Each catalog book with at least one sales line dated in May 2014.
SELECT DISTINCT b.*
FROM book_catalog b
WHERE b.book_id IN (
  SELECT d.book_id FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
  WHERE h.sale_date BETWEEN DATE '2014-05-01' AND DATE '2014-05-31')
