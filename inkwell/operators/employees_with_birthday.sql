-- Staff whose birthday is 11 September.
SELECT * FROM staff WHERE month(birth_date) = 9 AND day(birth_date) = 11
