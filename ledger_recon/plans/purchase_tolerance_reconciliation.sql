-- Lines of flagged suppliers without a line opposite whose taxable value is
-- within 10 rupees, equal rows collapsed; a null value only meets a null value.
WITH flagged AS (SELECT filer_gstin, return_period, party_id, party_name FROM ({{supplier_summary}}) WHERE NOT is_same),
lines AS (SELECT l.*, f.party_name FROM ({{purchase_lines}}) l JOIN flagged f USING (filer_gstin, return_period, party_id))
SELECT DISTINCT filer_gstin, return_period, CASE s WHEN 'b' THEN 'books_only' ELSE 'portal_only' END AS side,
       party_id, party_name, invoice_no, invoice_date, taxable, cgst, sgst, igst
FROM lines a
WHERE NOT EXISTS (SELECT 1 FROM lines o
                  WHERE o.s <> a.s AND o.filer_gstin = a.filer_gstin AND o.return_period = a.return_period
                    AND o.party_id = a.party_id
                    AND (abs(o.taxable - a.taxable) <= 10 OR (o.taxable IS NULL AND a.taxable IS NULL)))
