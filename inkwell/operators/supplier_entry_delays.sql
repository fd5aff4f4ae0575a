-- Purchase invoices per supplier and month, those entered seven or more days late, and the entry delay in days.
WITH h AS (SELECT DISTINCT * FROM purchase_headers WHERE supplier_id IS NOT NULL)
SELECT supplier_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       CAST(COUNT(purchase_id) AS BIGINT) AS invoices,
       CAST(SUM(CASE WHEN created_at >= CAST(purchase_date + INTERVAL 7 DAY AS TIMESTAMP) THEN 1 ELSE 0 END)
            AS BIGINT) AS late_invoices,
       AVG(date_diff('day', purchase_date, CAST(created_at AS DATE))) AS mean_delay_days,
       CAST(MAX(date_diff('day', purchase_date, CAST(created_at AS DATE))) AS INTEGER) AS max_delay_days
FROM h GROUP BY 1, 2
