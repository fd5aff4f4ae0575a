-- The sales line feed once per (change_id, sign).
SELECT DISTINCT * FROM sale_detail_changes
