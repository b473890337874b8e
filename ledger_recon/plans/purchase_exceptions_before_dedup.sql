-- Unmatched lines of flagged suppliers, one row for each landed line.
WITH lines AS ({{flagged_purchase_lines}})
SELECT line_id, CASE s WHEN 'b' THEN 'books_only' ELSE 'portal_only' END AS side, filer_gstin, return_period, party_id,
       invoice_no, invoice_date, taxable, cgst, sgst, igst
FROM lines a
WHERE NOT EXISTS (SELECT 1 FROM lines o WHERE o.s <> a.s AND o.filer_gstin = a.filer_gstin AND o.return_period = a.return_period
                  AND o.party_id = a.party_id AND o.bucket IS NOT DISTINCT FROM a.bucket)
