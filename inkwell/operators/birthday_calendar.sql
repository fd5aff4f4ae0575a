-- Customer accounts per birthday.
SELECT CAST(month(birth_date) AS INTEGER) AS birth_month, CAST(day(birth_date) AS INTEGER) AS birth_day,
       CAST(COUNT(*) AS BIGINT) AS customers
FROM customer_accounts WHERE birth_date IS NOT NULL GROUP BY 1, 2
