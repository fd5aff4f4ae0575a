-- Net invoices per employee and sale month over snapshot headers (+1) and feed images.
SELECT employee_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(SUM(sign) AS BIGINT) AS invoice_count
FROM (SELECT employee_id, sale_date, 1 AS sign FROM sale_headers
      UNION ALL SELECT employee_id, sale_date, sign FROM (SELECT DISTINCT * FROM sale_header_changes))
GROUP BY 1, 2
