-- Purchase exceptions of each scope with amounts rounded to 1, 10 and 100 rupees.
WITH lines AS (
  SELECT f.* EXCLUDE (bucket), u.unit,
         CASE u.unit WHEN 1 THEN round_even(f.taxable, 0) WHEN 10 THEN round_even(f.taxable, -1) ELSE round_even(f.taxable, -2) END AS bucket
  FROM ({{flagged_purchase_lines}}) f CROSS JOIN (VALUES (1), (10), (100)) u(unit)
),
left_over AS (
  SELECT DISTINCT s, filer_gstin, return_period, unit, party_id, invoice_no, invoice_date, taxable, cgst, sgst, igst FROM lines a
  WHERE NOT EXISTS (SELECT 1 FROM lines o WHERE o.s <> a.s AND o.unit = a.unit AND o.filer_gstin = a.filer_gstin
                    AND o.return_period = a.return_period AND o.party_id = a.party_id AND o.bucket IS NOT DISTINCT FROM a.bucket)
),
scopes AS (SELECT DISTINCT filer_gstin, return_period, unit FROM lines)
SELECT c.filer_gstin, c.return_period, c.unit, count(*) FILTER (WHERE l.s = 'b') AS books_only, count(*) FILTER (WHERE l.s = 'p') AS portal_only
FROM scopes c LEFT JOIN left_over l USING (filer_gstin, return_period, unit) GROUP BY ALL
