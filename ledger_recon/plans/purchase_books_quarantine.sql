-- Register rows that lack something the reconciliation needs, with all reasons.
WITH dated AS (
  SELECT *, coalesce(
    CASE WHEN regexp_full_match(entry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(entry_date AS DATE) END,
    CASE WHEN regexp_full_match(entry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_cast(split_part(entry_date, '/', 3) || '-' || lpad(split_part(entry_date, '/', 2), 2, '0')
                       || '-' || lpad(split_part(entry_date, '/', 1), 2, '0') AS DATE) END) AS day
  FROM purchase_books
),
judged AS (
  SELECT line_id, filer_gstin, return_period, src_file, row_no, list_filter([
    CASE WHEN gstin IS NULL THEN 'no_party' END, CASE WHEN basic_value IS NULL THEN 'no_taxable' END,
    CASE WHEN cgst IS NULL OR sgst IS NULL OR igst IS NULL THEN 'no_tax' END,
    CASE WHEN entry_date IS NOT NULL AND day IS NULL THEN 'bad_date' END, CASE WHEN bill_no IS NULL THEN 'no_bill' END],
    lambda r: r IS NOT NULL) AS reasons
  FROM dated
)
SELECT * FROM judged WHERE len(reasons) > 0
