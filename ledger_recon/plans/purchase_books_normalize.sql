-- The purchase register as typed lines, one per row.
SELECT line_id, filer_gstin, return_period, gstin AS party_id,
       coalesce(v_code, '') || '/' || coalesce(bill_no, '') AS invoice_no,
       coalesce(
         CASE WHEN regexp_full_match(entry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(entry_date AS DATE) END,
         CASE WHEN regexp_full_match(entry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_cast(split_part(entry_date, '/', 3) || '-' || lpad(split_part(entry_date, '/', 2), 2, '0')
                            || '-' || lpad(split_part(entry_date, '/', 1), 2, '0') AS DATE) END) AS invoice_date,
       CAST(basic_value AS DECIMAL(18,2)) AS taxable, CAST(cgst AS DECIMAL(18,2)) AS cgst,
       CAST(sgst AS DECIMAL(18,2)) AS sgst, CAST(igst AS DECIMAL(18,2)) AS igst
FROM purchase_books
