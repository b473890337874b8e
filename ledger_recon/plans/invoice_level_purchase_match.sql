-- Per scope, supplier and normalised invoice number, the totals of both sides and how they compare.
WITH sums AS (
  SELECT filer_gstin, return_period, party_id, norm_no,
         CASE WHEN count(*) FILTER (WHERE s = 'b') > 0 THEN coalesce(sum(taxable) FILTER (WHERE s = 'b'), 0) END AS b,
         CASE WHEN count(*) FILTER (WHERE s = 'p') > 0 THEN coalesce(sum(taxable) FILTER (WHERE s = 'p'), 0) END AS p
  FROM ({{numbered_lines}}) WHERE party_id IS NOT NULL AND norm_no <> '' GROUP BY ALL
)
SELECT filer_gstin, return_period, party_id, norm_no, CAST(b AS DECIMAL(28,2)) AS books_taxable, CAST(p AS DECIMAL(28,2)) AS portal_taxable,
       CASE WHEN p IS NULL THEN 'books_only' WHEN b IS NULL THEN 'portal_only' WHEN abs(b - p) <= 1 THEN 'matched' ELSE 'amount_differs' END AS status
FROM sums
