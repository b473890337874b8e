-- Per scope, distinct landed rows in each of the five ledgers.
WITH ids AS (
  SELECT DISTINCT 'sales_books' AS t, filer_gstin, return_period, line_id FROM sales_books
  UNION ALL SELECT DISTINCT 'sales_portal', filer_gstin, return_period, line_id FROM sales_portal
  UNION ALL SELECT DISTINCT 'purchase_books', filer_gstin, return_period, line_id FROM purchase_books
  UNION ALL SELECT DISTINCT 'portal_invoices', filer_gstin, return_period, line_id FROM portal_invoices
  UNION ALL SELECT DISTINCT 'portal_notes', filer_gstin, return_period, line_id FROM portal_notes
)
SELECT filer_gstin, return_period,
       count(*) FILTER (WHERE t = 'sales_books') AS sales_books, count(*) FILTER (WHERE t = 'sales_portal') AS sales_portal,
       count(*) FILTER (WHERE t = 'purchase_books') AS purchase_books,
       count(*) FILTER (WHERE t = 'portal_invoices') AS portal_invoices,
       count(*) FILTER (WHERE t = 'portal_notes') AS portal_notes
FROM ids GROUP BY ALL
