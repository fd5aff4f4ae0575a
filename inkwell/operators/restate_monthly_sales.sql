WITH new_headers AS (
    -- Sales headers after the change feed.
    WITH feed AS (SELECT DISTINCT * FROM sale_header_changes),
    last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY change_id DESC, sign DESC) AS rn
                            FROM feed) WHERE rn = 1)
    SELECT s.* FROM sale_headers s WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.sale_id = s.sale_id)
    UNION ALL
    SELECT sale_id, employee_id, customer_id, sale_date, created_at, channel FROM last WHERE sign = 1),
  new_lines AS (
    -- Sales lines after the change feed: each touched key ends as its last image.
    WITH feed AS (SELECT DISTINCT * FROM sale_detail_changes),
    last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id, line_no
                                                        ORDER BY change_id DESC, sign DESC) AS rn FROM feed)
             WHERE rn = 1),
    snap AS (SELECT DISTINCT * FROM sale_details)
    SELECT s.* FROM snap s
    WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.sale_id = s.sale_id AND l.line_no = s.line_no)
    UNION ALL
    SELECT sale_id, line_no, book_id, qty FROM last WHERE sign = 1),
  books AS (SELECT DISTINCT * FROM book_catalog),
  old AS (
    SELECT date_trunc('month', sale_date)::DATE AS month, count(DISTINCT h.sale_id) AS invoice_count, sum(qty * sale_price) AS revenue
    FROM sale_headers h LEFT JOIN (SELECT DISTINCT * FROM sale_details) l USING (sale_id) LEFT JOIN books USING (book_id) GROUP BY 1),
  new AS (
    SELECT date_trunc('month', sale_date)::DATE AS month, count(DISTINCT h.sale_id) AS invoice_count, sum(qty * sale_price) AS revenue
    FROM new_headers h LEFT JOIN new_lines l USING (sale_id) LEFT JOIN books USING (book_id) GROUP BY 1)
SELECT month, coalesce(old.invoice_count, 0) AS old_invoice_count, coalesce(new.invoice_count, 0) AS new_invoice_count,
  old.revenue AS old_revenue, new.revenue AS new_revenue
FROM old FULL JOIN new USING (month)
WHERE coalesce(old.invoice_count, 0) <> coalesce(new.invoice_count, 0) OR old.revenue IS DISTINCT FROM new.revenue
