-- Sales lines of books and portal with no identical line opposite, per scope;
-- scopes with a blank taxable value on either side give no rows.
WITH src AS (
  SELECT 'b' AS s, * FROM sales_books
  UNION ALL
  SELECT 'p' AS s, * FROM (SELECT DISTINCT * FROM sales_portal)
),
lines AS (
  SELECT s, line_id, filer_gstin, return_period, taxable_value,
    recipient_gstin AS party_id,
    invoice_number AS invoice_no,
    coalesce(
      CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_cast(invoice_date AS DATE) END,
      CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN try_cast(split_part(invoice_date, '/', 3) || '-' || lpad(split_part(invoice_date, '/', 2), 2, '0')
                         || '-' || lpad(split_part(invoice_date, '/', 1), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
           THEN try_cast(split_part(invoice_date, '-', 3) || '-' || lpad(split_part(invoice_date, '-', 2), 2, '0')
                         || '-' || lpad(split_part(invoice_date, '-', 1), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
           THEN try_cast(split_part(invoice_date, '-', 3) || '-'
                         || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                                    lower(split_part(invoice_date, '-', 2))) AS VARCHAR), 2, '0')
                         || '-' || lpad(split_part(invoice_date, '-', 1), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
           THEN try_cast('20' || split_part(invoice_date, '-', 3) || '-'
                         || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                                    lower(split_part(invoice_date, '-', 2))) AS VARCHAR), 2, '0')
                         || '-' || lpad(split_part(invoice_date, '-', 1), 2, '0') AS DATE) END
    ) AS invoice_date,
    CAST(invoice_value AS DECIMAL(18,2)) AS invoice_value,
    CAST(rate AS DECIMAL(7,3)) AS rate,
    CAST(trunc(CAST(taxable_value AS DECIMAL(18,2))) AS BIGINT) AS taxable_whole
  FROM src
),
rejected AS (
  SELECT DISTINCT filer_gstin, return_period FROM lines WHERE taxable_value IS NULL
),
ok AS (
  SELECT l.* FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM rejected r
                    WHERE r.filer_gstin = l.filer_gstin AND r.return_period = l.return_period)
)
SELECT a.filer_gstin, a.return_period,
       CASE a.s WHEN 'b' THEN 'books_only' ELSE 'portal_only' END AS side,
       a.line_id, a.party_id, a.invoice_no, a.invoice_date, a.invoice_value, a.rate, a.taxable_whole
FROM ok a
WHERE NOT EXISTS (
  SELECT 1 FROM ok o
  WHERE o.s <> a.s
    AND o.filer_gstin = a.filer_gstin AND o.return_period = a.return_period
    AND o.party_id IS NOT DISTINCT FROM a.party_id
    AND o.invoice_no IS NOT DISTINCT FROM a.invoice_no
    AND o.invoice_date IS NOT DISTINCT FROM a.invoice_date
    AND o.invoice_value IS NOT DISTINCT FROM a.invoice_value
    AND o.rate IS NOT DISTINCT FROM a.rate
    AND o.taxable_whole IS NOT DISTINCT FROM a.taxable_whole)
