-- Per scope, input tax on books-only and portal-only purchase lines.
SELECT filer_gstin, return_period,
       count(*) FILTER (WHERE side = 'books_only') AS books_only_rows,
       CAST(coalesce(sum(coalesce(cgst,0) + coalesce(sgst,0) + coalesce(igst,0)) FILTER (WHERE side = 'books_only'), 0) AS DECIMAL(28,2)) AS books_only_tax,
       count(*) FILTER (WHERE side = 'portal_only') AS portal_only_rows,
       CAST(coalesce(sum(coalesce(cgst,0) + coalesce(sgst,0) + coalesce(igst,0)) FILTER (WHERE side = 'portal_only'), 0) AS DECIMAL(28,2)) AS portal_only_tax
FROM ({{purchase_reconciliation}}) GROUP BY ALL
