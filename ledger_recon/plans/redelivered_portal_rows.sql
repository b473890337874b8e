-- Portal landing ids delivered more than once, per table.
SELECT 'sales_portal' AS table_name, line_id, count(*) AS copies, any_value(src_file) AS src_file, any_value(row_no) AS row_no
FROM sales_portal GROUP BY line_id HAVING count(*) > 1
UNION ALL
SELECT 'portal_invoices', line_id, count(*), any_value(src_file), any_value(row_no) FROM portal_invoices GROUP BY line_id HAVING count(*) > 1
UNION ALL
SELECT 'portal_notes', line_id, count(*), any_value(src_file), any_value(row_no) FROM portal_notes GROUP BY line_id HAVING count(*) > 1
