-- Least-squares line of each book's monthly units, January 2011 to June 2016 (t = 0..65).
WITH lines AS (SELECT DISTINCT d.*, h.sale_date FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
               WHERE d.book_id IS NOT NULL AND h.sale_date >= DATE '2011-01-01' AND h.sale_date < DATE '2016-07-01'),
m AS (SELECT book_id, (year(sale_date) - 2011) * 12 + month(sale_date) - 1 AS t, SUM(COALESCE(qty, 0)) AS y
      FROM lines GROUP BY 1, 2),
b AS (SELECT book_id, COUNT(*) AS months, CAST(SUM(y) AS BIGINT) AS sy, CAST(SUM(t * y) AS BIGINT) AS sty
      FROM m GROUP BY 1),
f AS (SELECT book_id, sy, CAST(66 * sty - 2145 * sy AS DOUBLE) / 1580865.0 AS slope FROM b WHERE months >= 12)
SELECT book_id, slope, (CAST(sy AS DOUBLE) - slope * 2145.0) / 66.0 AS intercept FROM f
