-- Sales headers plus the invoices inserted by the feed, without channel and entry time.
WITH feed AS (SELECT DISTINCT * FROM sale_header_changes),
ins AS (SELECT * FROM feed f WHERE sign = 1
        AND NOT EXISTS (SELECT 1 FROM feed o WHERE o.change_id = f.change_id AND o.sign = -1))
SELECT * FROM sale_headers
UNION ALL
SELECT DISTINCT sale_id, employee_id, customer_id, sale_date, CAST(NULL AS TIMESTAMP) AS created_at,
       CAST(NULL AS VARCHAR) AS channel
FROM ins WHERE sale_id NOT IN (SELECT sale_id FROM sale_headers)
