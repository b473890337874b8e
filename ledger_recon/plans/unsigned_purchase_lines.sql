-- Amounts of all purchase lines as stored, with what decides which tax is due.
SELECT 'purchase_books' AS table_name, line_id, filer_gstin, return_period, gstin AS party_id, filer_gstin[:2] AS place,
       CAST(basic_value AS DECIMAL(18,2)) AS taxable, CAST(tax_pct AS DECIMAL(7,3)) AS rate,
       CAST(cgst AS DECIMAL(18,2)) AS cgst, CAST(sgst AS DECIMAL(18,2)) AS sgst, CAST(igst AS DECIMAL(18,2)) AS igst
FROM purchase_books
UNION ALL
SELECT t, line_id, filer_gstin, return_period, supplier_gstin, place_of_supply[:2], CAST(taxable_value AS DECIMAL(18,2)),
       CAST(rate AS DECIMAL(7,3)), CAST(cgst AS DECIMAL(18,2)), CAST(sgst AS DECIMAL(18,2)), CAST(igst AS DECIMAL(18,2))
FROM (SELECT DISTINCT 'portal_invoices' AS t, line_id, filer_gstin, return_period, supplier_gstin, place_of_supply, taxable_value, rate, cgst, sgst, igst
      FROM portal_invoices
      UNION ALL
      SELECT DISTINCT 'portal_notes', line_id, filer_gstin, return_period, supplier_gstin, place_of_supply, taxable_value, rate, cgst, sgst, igst
      FROM portal_notes)
