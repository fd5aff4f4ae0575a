-- Sales invoices entered seven or more whole days after their sale date.
SELECT sale_id, sale_date, created_at, CAST(date_diff('day', sale_date, CAST(created_at AS DATE)) AS INTEGER)
       AS delay_days
FROM sale_headers WHERE created_at >= CAST(sale_date + INTERVAL 7 DAY AS TIMESTAMP)
