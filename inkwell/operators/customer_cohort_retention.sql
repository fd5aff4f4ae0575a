-- Customers by month of first purchase who buy again in each later month.
WITH firsts AS (SELECT customer_id, date_trunc('month', MIN(sale_date))::DATE AS cohort_month FROM sale_headers
                WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT cohort_month, datediff('month', cohort_month, sale_date)::INT AS months_since, count(DISTINCT h.customer_id) AS customers,
       (SELECT count(*) FROM firsts g WHERE g.cohort_month = f.cohort_month) AS cohort_size
FROM firsts f JOIN sale_headers h ON h.customer_id = f.customer_id GROUP BY ALL
