-- Books-only lines whose amount bucket the supplier has on the portal of the following period.
WITH open AS (
  SELECT *, round_even(taxable, -1) AS bucket, CAST(return_period[3:] AS INT) * 12 + CAST(return_period[:2] AS INT) AS next_month
  FROM ({{purchase_reconciliation}}) WHERE side = 'books_only'
),
portal AS (SELECT *, round_even(taxable, -1) AS bucket FROM ({{purchase_lines}}) WHERE s = 'p')
SELECT o.filer_gstin, o.return_period, o.party_id, o.invoice_no, o.invoice_date, o.taxable, o.cgst, o.sgst, o.igst,
       p.return_period AS next_period, count(*) AS portal_lines
FROM open o JOIN portal p ON p.filer_gstin = o.filer_gstin AND p.party_id = o.party_id AND p.bucket = o.bucket
                         AND p.return_period = lpad(CAST(o.next_month % 12 + 1 AS VARCHAR), 2, '0') || CAST(o.next_month // 12 AS VARCHAR)
GROUP BY ALL
