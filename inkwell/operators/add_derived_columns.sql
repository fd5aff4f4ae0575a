-- Supplier list with empty total columns.
SELECT *, CAST(NULL AS BIGINT) AS total_units, CAST(NULL AS DECIMAL(38,4)) AS total_amount FROM supplier_list
