-- Catalog row of the book of every sales line dated in May 2014.
WITH lines AS (
  SELECT DISTINCT d.sale_id, d.line_no, d.book_id, d.qty
  FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
  WHERE h.sale_date >= DATE '2014-05-01' AND h.sale_date <= DATE '2014-05-31'),
books AS (SELECT DISTINCT * FROM book_catalog)
SELECT b.* FROM lines l JOIN books b ON l.book_id = b.book_id
