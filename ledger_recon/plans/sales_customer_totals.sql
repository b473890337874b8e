-- Per scope and customer, number, taxable and gross value of the sales lines on each side.
WITH lines AS (
  SELECT 'b' AS s, filer_gstin, return_period, recipient_gstin AS party_id, CAST(taxable_value AS DECIMAL(18,2)) AS taxable,
         CAST(invoice_value AS DECIMAL(18,2)) AS gross FROM sales_books
  UNION ALL
  SELECT 'p', filer_gstin, return_period, recipient_gstin, CAST(taxable_value AS DECIMAL(18,2)), CAST(invoice_value AS DECIMAL(18,2))
  FROM (SELECT DISTINCT * FROM sales_portal)
),
sums AS (
  SELECT filer_gstin, return_period, party_id, count(*) FILTER (WHERE s = 'b') AS nb, count(*) FILTER (WHERE s = 'p') AS np,
         coalesce(sum(taxable) FILTER (WHERE s = 'b'), 0) AS tb, coalesce(sum(taxable) FILTER (WHERE s = 'p'), 0) AS tp,
         coalesce(sum(gross) FILTER (WHERE s = 'b'), 0) AS gb, coalesce(sum(gross) FILTER (WHERE s = 'p'), 0) AS gp
  FROM lines GROUP BY ALL
)
SELECT filer_gstin, return_period, party_id, nb AS invoices_books, np AS invoices_portal, tb AS taxable_books, tp AS taxable_portal,
       gb AS gross_books, gp AS gross_portal, tb - tp AS taxable_diff, gb - gp AS gross_diff
FROM sums
