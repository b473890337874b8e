-- All lines of flagged suppliers, the input of the amount match.
SELECT line_id, CASE s WHEN 'b' THEN 'books' ELSE 'portal' END AS side, filer_gstin, return_period, party_id, invoice_no, invoice_date,
       taxable, cgst, sgst, igst, CAST(bucket AS DECIMAL(18,0)) AS bucket
FROM ({{flagged_purchase_lines}})
