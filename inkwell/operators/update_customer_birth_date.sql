-- Customer accounts with customer 8400000000001 born on 2001-05-17.
SELECT customer_id, customer_name,
       CASE WHEN customer_id = 8400000000001 THEN DATE '2001-05-17' ELSE birth_date END AS birth_date,
       email, joined_on
FROM customer_accounts
