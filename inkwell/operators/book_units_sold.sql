-- Units of book BK000000007 sold in 2014.
SELECT CAST(SUM(qty) AS BIGINT) AS units_sold FROM (
  SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
  WHERE year(h.sale_date) = 2014 AND d.book_id = 'BK000000007')
