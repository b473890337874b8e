-- Sales rows with a blank taxable value, portal copies once.
SELECT line_id, 'books' AS side, filer_gstin, return_period, src_file, row_no FROM sales_books WHERE taxable_value IS NULL
UNION ALL
SELECT DISTINCT line_id, 'portal', filer_gstin, return_period, src_file, row_no FROM sales_portal WHERE taxable_value IS NULL
