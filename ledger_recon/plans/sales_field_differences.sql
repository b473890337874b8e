-- Sales exceptions of both sides that are the same invoice but for case and outer white space, and the fields that differ.
WITH found AS (SELECT *, lower(regexp_replace(invoice_no, '^\s+|\s+$', '', 'g')) AS norm_no FROM ({{sales_reconciliation}}))
SELECT b.filer_gstin, b.return_period, b.line_id AS books_line_id, p.line_id AS portal_line_id, b.party_id,
       list_filter([CASE WHEN b.invoice_no IS DISTINCT FROM p.invoice_no THEN 'invoice_no' END,
                    CASE WHEN b.invoice_date IS DISTINCT FROM p.invoice_date THEN 'invoice_date' END,
                    CASE WHEN b.invoice_value IS DISTINCT FROM p.invoice_value THEN 'invoice_value' END,
                    CASE WHEN b.rate IS DISTINCT FROM p.rate THEN 'rate' END,
                    CASE WHEN b.taxable_whole IS DISTINCT FROM p.taxable_whole THEN 'taxable_whole' END], lambda f: f IS NOT NULL) AS differs
FROM found b JOIN found p ON b.side = 'books_only' AND p.side = 'portal_only' AND b.filer_gstin = p.filer_gstin
  AND b.return_period = p.return_period AND b.party_id IS NOT DISTINCT FROM p.party_id AND b.norm_no = p.norm_no
