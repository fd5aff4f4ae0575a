-- Customer accounts born on 2001-05-17.
SELECT * FROM customer_accounts WHERE birth_date = DATE '2001-05-17'
