-- Scopes of which only one side had landed 20 days after the end of the period,
-- once anything of the same ledger has landed later than that.
WITH landed AS (
  SELECT 'sales' AS ledger, 'books' AS side, filer_gstin, return_period, loaded_at FROM sales_books
  UNION ALL SELECT 'sales', 'portal', filer_gstin, return_period, loaded_at FROM sales_portal
  UNION ALL SELECT 'purchases', 'books', filer_gstin, return_period, loaded_at FROM purchase_books
  UNION ALL SELECT 'purchases', 'portal', filer_gstin, return_period, loaded_at FROM portal_invoices
  UNION ALL SELECT 'purchases', 'portal', filer_gstin, return_period, loaded_at FROM portal_notes
),
dated AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY ledger) AS latest,
         CAST(make_date(CAST(return_period[3:] AS INT), CAST(return_period[:2] AS INT), 1) + INTERVAL 1 MONTH + INTERVAL 20 DAY
              AS TIMESTAMP) AS deadline
  FROM landed
)
SELECT ledger, filer_gstin, return_period, CASE min(side) WHEN 'books' THEN 'portal' ELSE 'books' END AS missing, deadline
FROM dated WHERE loaded_at <= deadline AND latest > deadline
GROUP BY ledger, filer_gstin, return_period, deadline HAVING count(DISTINCT side) = 1
