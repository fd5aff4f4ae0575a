-- Staff born on 1990-09-11.
SELECT * FROM staff WHERE birth_date = DATE '1990-09-11'
