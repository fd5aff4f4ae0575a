-- Customer accounts whose birthday is 17 May.
SELECT * FROM customer_accounts WHERE month(birth_date) = 5 AND day(birth_date) = 17
