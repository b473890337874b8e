-- Lines whose tax is more than a rupee off the stated rate on the taxable value.
SELECT * FROM (
  SELECT table_name, line_id, filer_gstin, return_period, party_id, taxable, rate, CAST(cgst + sgst + igst AS DECIMAL(19,2)) AS tax,
         CAST(round(CAST(taxable AS DECIMAL(24,2)) * rate / 100, 2) AS DECIMAL(18,2)) AS expected_tax
  FROM ({{unsigned_purchase_lines}}))
WHERE abs(tax - expected_tax) > 1
