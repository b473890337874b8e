-- Per scope and reported supplier, collapsed exception rows on each side.
SELECT filer_gstin, return_period, party_id, party_name,
       count(*) FILTER (WHERE side = 'books_only') AS books_only,
       count(*) FILTER (WHERE side = 'portal_only') AS portal_only
FROM ({{purchase_reconciliation}}) GROUP BY ALL
