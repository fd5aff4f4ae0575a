-- Pairs of books on at least 20 common invoices (brute force over all pairs of each invoice).
WITH lines AS (SELECT DISTINCT d.sale_id, d.book_id FROM sale_details d JOIN sale_headers h ON d.sale_id = h.sale_id
               WHERE d.book_id IS NOT NULL)
SELECT a.book_id AS book_a, b.book_id AS book_b, CAST(COUNT(*) AS BIGINT) AS invoices
FROM lines a JOIN lines b ON a.sale_id = b.sale_id AND a.book_id < b.book_id
GROUP BY 1, 2 HAVING COUNT(*) >= 20
