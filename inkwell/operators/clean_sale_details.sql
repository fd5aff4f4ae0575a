-- Distinct sales lines whose invoice exists.
SELECT DISTINCT * FROM sale_details WHERE sale_id IN (SELECT sale_id FROM sale_headers)
