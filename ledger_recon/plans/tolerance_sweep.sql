-- Suppliers flagged per scope at tolerances 0, 1, 10, 100 and 1000.
WITH s AS ({{supplier_summary}}),
t AS (SELECT * FROM (VALUES (0), (1), (10), (100), (1000)) v(tolerance))
SELECT filer_gstin, return_period, t.tolerance, count(*) AS suppliers,
       count(*) FILTER (WHERE abs(taxable_books - taxable_portal) > t.tolerance
              OR abs((cgst_books + sgst_books + igst_books) - (cgst_portal + sgst_portal + igst_portal)) > t.tolerance)
         AS flagged
FROM s, t GROUP BY filer_gstin, return_period, t.tolerance
