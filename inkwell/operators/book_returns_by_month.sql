-- Returned units per book per month: distinct lines with a negative qty on existing invoices.
WITH lines AS (SELECT DISTINCT d.*, h.sale_date
               FROM sale_details d JOIN (SELECT DISTINCT sale_id, sale_date FROM sale_headers) h USING (sale_id)
               WHERE d.qty < 0 AND d.book_id IS NOT NULL)
SELECT book_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS return_lines,
       CAST(-SUM(qty) AS BIGINT) AS units_returned
FROM lines GROUP BY 1, 2
