-- Sales headers left after deleting customer 8400000000001's invoices.
SELECT * FROM sale_headers WHERE customer_id IS NULL OR customer_id <> 8400000000001
