-- The ten best-selling books by units in every month.
WITH lines AS (SELECT DISTINCT d.*, h.sale_date FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
               WHERE d.book_id IS NOT NULL),
u AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, book_id, CAST(SUM(qty) AS BIGINT) AS units
      FROM lines GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY units DESC NULLS LAST, book_id) AS INTEGER)
             AS rank, book_id, units FROM u)
SELECT * FROM r WHERE rank <= 10
