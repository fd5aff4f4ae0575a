WITH forgotten AS (
    SELECT customer_id FROM customer_accounts WHERE joined_on < DATE '2013-07-01' AND customer_id NOT IN (
      SELECT customer_id FROM (SELECT customer_id, sale_date FROM sale_headers UNION ALL SELECT customer_id, sale_date FROM sale_header_changes)
      WHERE sale_date >= DATE '2013-07-01' AND customer_id IS NOT NULL))
SELECT 'customer_accounts' AS table_name, (SELECT count(*) FROM forgotten) AS rows_changed, count(*) - (SELECT count(*) FROM forgotten) AS row_count
FROM customer_accounts
UNION ALL SELECT 'sale_headers', count(*) FILTER (customer_id IN (FROM forgotten)), count(*) FROM sale_headers
UNION ALL SELECT 'sale_header_changes', count(*) FILTER (customer_id IN (FROM forgotten)), count(*) FROM sale_header_changes
