-- Sales lines left after deleting customer 8400000000001's invoices.
SELECT DISTINCT * FROM sale_details
WHERE sale_id NOT IN (SELECT sale_id FROM sale_headers WHERE customer_id = 8400000000001)
