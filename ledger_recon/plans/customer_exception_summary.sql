-- Per filer and customer over all periods, sales exceptions on each side.
SELECT filer_gstin, party_id, count(*) FILTER (WHERE side = 'books_only') AS books_only,
       count(*) FILTER (WHERE side = 'portal_only') AS portal_only, count(DISTINCT return_period) AS periods
FROM ({{sales_reconciliation}}) GROUP BY ALL
