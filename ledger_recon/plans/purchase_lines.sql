-- Books and portal purchase lines (portal copies removed, credit notes negated),
-- null suppliers dropped; s is 'b' or 'p'.
SELECT 'b' AS s, line_id, 0 AS part, filer_gstin, return_period, gstin AS party_id,
       coalesce(v_code, '') || '/' || coalesce(bill_no, '') AS invoice_no,
       coalesce(
         CASE WHEN regexp_full_match(entry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(entry_date AS DATE) END,
         CASE WHEN regexp_full_match(entry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_cast(split_part(entry_date, '/', 3) || '-' || lpad(split_part(entry_date, '/', 2), 2, '0')
                            || '-' || lpad(split_part(entry_date, '/', 1), 2, '0') AS DATE) END) AS invoice_date,
       CAST(basic_value AS DECIMAL(18,2)) AS taxable, CAST(cgst AS DECIMAL(18,2)) AS cgst,
       CAST(sgst AS DECIMAL(18,2)) AS sgst, CAST(igst AS DECIMAL(18,2)) AS igst
FROM purchase_books WHERE gstin IS NOT NULL
UNION ALL
SELECT 'p' AS s, line_id, part, filer_gstin, return_period, supplier_gstin AS party_id, invoice_number AS invoice_no,
       CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_cast(split_part(invoice_date, '/', 3) || '-' || lpad(split_part(invoice_date, '/', 2), 2, '0')
                          || '-' || lpad(split_part(invoice_date, '/', 1), 2, '0') AS DATE) END AS invoice_date,
       CASE WHEN neg THEN -CAST(taxable_value AS DECIMAL(18,2)) ELSE CAST(taxable_value AS DECIMAL(18,2)) END,
       CASE WHEN neg THEN -CAST(cgst AS DECIMAL(18,2)) ELSE CAST(cgst AS DECIMAL(18,2)) END,
       CASE WHEN neg THEN -CAST(sgst AS DECIMAL(18,2)) ELSE CAST(sgst AS DECIMAL(18,2)) END,
       CASE WHEN neg THEN -CAST(igst AS DECIMAL(18,2)) ELSE CAST(igst AS DECIMAL(18,2)) END
FROM (
  SELECT 0 AS part, false AS neg, line_id, filer_gstin, return_period, supplier_gstin, invoice_number, invoice_date,
         taxable_value, cgst, sgst, igst FROM (SELECT DISTINCT * FROM portal_invoices)
  UNION ALL
  SELECT 1 AS part, note_type = 'Credit Note' AS neg, line_id, filer_gstin, return_period, supplier_gstin,
         invoice_number, invoice_date, taxable_value, cgst, sgst, igst FROM (SELECT DISTINCT * FROM portal_notes)
) WHERE supplier_gstin IS NOT NULL
