-- Suppliers failing the tolerance test, with taxable and tax gaps books minus portal.
SELECT filer_gstin, return_period, party_id, party_name,
       CAST(taxable_books - taxable_portal AS DECIMAL(29,2)) AS taxable_diff,
       CAST((cgst_books + sgst_books + igst_books) - (cgst_portal + sgst_portal + igst_portal) AS DECIMAL(30,2)) AS tax_diff
FROM ({{supplier_summary}}) WHERE NOT is_same
