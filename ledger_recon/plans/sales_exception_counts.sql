-- Two rows per reconciled scope: the number of books-only and portal-only sales rows.
WITH ex AS ({{sales_reconciliation}}),
scopes AS (
  SELECT filer_gstin, return_period FROM sales_books UNION SELECT filer_gstin, return_period FROM sales_portal
),
rejected AS (
  SELECT filer_gstin, return_period FROM sales_books WHERE taxable_value IS NULL
  UNION SELECT filer_gstin, return_period FROM sales_portal WHERE taxable_value IS NULL
),
ok AS (SELECT * FROM scopes EXCEPT SELECT * FROM rejected),
sides AS (SELECT * FROM (VALUES ('books_only'), ('portal_only')) t(side))
SELECT o.filer_gstin, o.return_period, s.side,
       (SELECT count(*) FROM ex WHERE ex.filer_gstin = o.filer_gstin AND ex.return_period = o.return_period
          AND ex.side = s.side) AS n
FROM ok o, sides s
