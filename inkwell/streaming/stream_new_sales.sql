SELECT h.change_id AS header_change_id, l.change_id AS line_change_id, sale_id, line_no, sale_date, employee_id, customer_id, channel, book_id, qty
FROM (SELECT DISTINCT * FROM sale_header_changes WHERE sign = 1) h JOIN (SELECT DISTINCT * FROM sale_detail_changes WHERE sign = 1) l USING (sale_id)
WHERE sale_id NOT IN (SELECT sale_id FROM sale_headers)
