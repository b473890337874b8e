-- Portal lines marked as not eligible for input tax credit, with their signed tax.
WITH ids AS (SELECT DISTINCT 0 AS part, line_id FROM portal_invoices WHERE itc_availability = 'No'
             UNION ALL SELECT DISTINCT 1, line_id FROM portal_notes WHERE itc_availability = 'No')
SELECT filer_gstin, return_period, count(*) AS rows, count(DISTINCT party_id) AS suppliers,
       CAST(sum(coalesce(cgst, 0) + coalesce(sgst, 0) + coalesce(igst, 0)) AS DECIMAL(28,2)) AS tax
FROM ({{purchase_lines}}) l JOIN ids ON l.s = 'p' AND ids.part = l.part AND ids.line_id = l.line_id GROUP BY ALL
