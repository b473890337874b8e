-- Purchase lines of both sides with their normalised invoice number; register
-- entries without a supplier are kept.
SELECT l.s, l.line_id, l.filer_gstin, l.return_period, l.party_id, l.taxable, l.cgst, l.sgst, l.igst,
       regexp_replace(regexp_replace(upper(CASE l.s WHEN 'b' THEN b.bill_no ELSE l.invoice_no END), '[^A-Z0-9]', '', 'g'), '^0+', '') AS norm_no
FROM ({{purchase_lines}}) l LEFT JOIN purchase_books b ON l.s = 'b' AND b.line_id = l.line_id
UNION ALL
SELECT 'b', line_id, filer_gstin, return_period, NULL, CAST(basic_value AS DECIMAL(18,2)), CAST(cgst AS DECIMAL(18,2)),
       CAST(sgst AS DECIMAL(18,2)), CAST(igst AS DECIMAL(18,2)),
       regexp_replace(regexp_replace(upper(bill_no), '[^A-Z0-9]', '', 'g'), '^0+', '')
FROM purchase_books WHERE gstin IS NULL
