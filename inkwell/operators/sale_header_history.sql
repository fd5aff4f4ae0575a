-- Every version of every sales invoice header with the time in which it held.
WITH feed AS (SELECT DISTINCT * FROM sale_header_changes),
versions AS (SELECT DISTINCT *, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS change_ts FROM sale_headers
             UNION ALL SELECT * EXCLUDE (sign) FROM feed WHERE sign = 1)
SELECT sale_id, row_number() OVER (PARTITION BY sale_id ORDER BY change_id NULLS FIRST)::INT AS version, employee_id, customer_id, sale_date,
       created_at, channel, change_ts AS valid_from,
       (SELECT arg_min(f.change_ts, f.change_id) FROM feed f WHERE f.sale_id = v.sale_id AND f.change_id > COALESCE(v.change_id, -1)) AS valid_to
FROM versions v
