-- How many days after the invoice suppliers file it, and how often after the 11th of the following month.
WITH rows AS (
  SELECT DISTINCT 0 AS part, line_id, supplier_gstin, return_period, invoice_date, filing_date FROM portal_invoices
  UNION ALL SELECT DISTINCT 1, line_id, supplier_gstin, return_period, invoice_date, filing_date FROM portal_notes
),
dated AS (
  SELECT supplier_gstin, make_date(CAST(return_period[3:] AS INT), CAST(return_period[:2] AS INT), 1) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS due,
         CAST(try_strptime(invoice_date, '%d/%m/%Y') AS DATE) AS invoiced, CAST(try_strptime(filing_date, '%d-%m-%Y') AS DATE) AS filed
  FROM rows
)
SELECT supplier_gstin, count(*) AS rows, count(*) FILTER (WHERE filed > due) AS late_rows,
       avg(filed - invoiced) AS avg_delay_days, CAST(max(filed - invoiced) AS INT) AS max_delay_days
FROM dated WHERE invoiced IS NOT NULL AND filed IS NOT NULL GROUP BY supplier_gstin
