-- Catalog rows of the ten books with most units sold in May 2014.
WITH lines AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
               WHERE h.sale_date >= DATE '2014-05-01' AND h.sale_date < DATE '2014-06-01'),
units AS (SELECT book_id, SUM(qty) AS units FROM lines WHERE book_id IS NOT NULL GROUP BY book_id),
winners AS (SELECT book_id FROM units ORDER BY units DESC NULLS LAST, book_id ASC LIMIT 10)
SELECT DISTINCT b.* FROM book_catalog b WHERE b.book_id IN (SELECT book_id FROM winners)
