-- Sales lines left after deleting the invoices of 2014-08-11.
SELECT DISTINCT * FROM sale_details
WHERE sale_id NOT IN (SELECT sale_id FROM sale_headers WHERE sale_date = DATE '2014-08-11')
