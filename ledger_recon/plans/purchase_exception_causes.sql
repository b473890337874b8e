-- Why each unmatched purchase line has no counterpart: lines opposite with the
-- same invoice number differ in amount, period or supplier, or there are none.
WITH flagged AS (SELECT filer_gstin, return_period, party_id FROM ({{supplier_summary}}) WHERE NOT is_same),
lines AS (SELECT l.*, round_even(taxable, -1) AS bucket FROM ({{purchase_lines}}) l JOIN flagged USING (filer_gstin, return_period, party_id)),
numbered AS (SELECT *, round_even(taxable, -1) AS bucket FROM ({{numbered_lines}})),
left_over AS (
  SELECT a.*, n.norm_no FROM lines a JOIN numbered n ON n.s = a.s AND n.line_id = a.line_id AND n.party_id = a.party_id
  WHERE NOT EXISTS (SELECT 1 FROM lines o WHERE o.s <> a.s AND o.filer_gstin = a.filer_gstin AND o.return_period = a.return_period
                    AND o.party_id = a.party_id AND o.bucket IS NOT DISTINCT FROM a.bucket)
),
counted AS (
  SELECT a.s, a.line_id, a.filer_gstin, a.return_period, a.party_id, a.invoice_no, a.taxable,
         count(*) FILTER (WHERE o.return_period = a.return_period AND o.party_id = a.party_id) AS amounts,
         count(*) FILTER (WHERE o.return_period <> a.return_period AND o.party_id = a.party_id) AS periods,
         count(*) FILTER (WHERE o.return_period = a.return_period AND o.bucket = a.bucket AND o.party_id IS DISTINCT FROM a.party_id) AS parties
  FROM left_over a LEFT JOIN numbered o ON o.s <> a.s AND o.filer_gstin = a.filer_gstin AND o.norm_no = a.norm_no AND a.norm_no <> ''
  GROUP BY ALL
)
SELECT line_id, CASE s WHEN 'b' THEN 'books_only' ELSE 'portal_only' END AS side, filer_gstin, return_period, party_id, invoice_no, taxable,
       CASE WHEN amounts > 0 THEN 'amount' WHEN periods > 0 THEN 'period' WHEN parties > 0 THEN 'party' ELSE 'missing' END AS cause,
       CASE WHEN amounts > 0 THEN amounts WHEN periods > 0 THEN periods ELSE parties END AS candidates
FROM counted
