-- Days of stock at the sales rate of the 90 days before 2016-07-01.
WITH lines AS (SELECT DISTINCT d.* FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
               WHERE h.sale_date >= DATE '2016-07-01' - 90 AND h.sale_date < DATE '2016-07-01'),
b AS (SELECT DISTINCT b.book_id, b.stock_qty, COALESCE((SELECT SUM(qty) FROM lines l WHERE l.book_id = b.book_id), 0)::BIGINT AS recent_units
      FROM book_catalog b)
SELECT *, CASE WHEN recent_units > 0 THEN greatest(stock_qty, 0) * 90.0::DOUBLE / recent_units + 0 * stock_qty END AS cover_days,
       COALESCE(recent_units > 0 AND stock_qty * 90 < 30 * recent_units, false) AS runs_out_soon FROM b
