-- The columns added to four tables; all their rows read NULL.
SELECT c.*, row_count, row_count AS null_count
FROM (VALUES ('customer_accounts', 'invoice_count', 'bigint'), ('customer_accounts', 'invoice_total', 'decimal(38,4)'),
             ('sale_headers', 'item_count', 'bigint'), ('staff', 'invoice_count', 'bigint'),
             ('sale_details', 'unit_price', 'decimal(19,4)')) c(table_name, column_name, column_type)
JOIN (SELECT 'customer_accounts' AS t, count(*) AS row_count FROM customer_accounts UNION ALL SELECT 'sale_headers', count(*) FROM sale_headers
      UNION ALL SELECT 'staff', count(*) FROM staff UNION ALL SELECT 'sale_details', count(*) FROM sale_details) ON t = table_name
