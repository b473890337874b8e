-- Register rows equal in scope and all seven line columns, in groups of two or more.
SELECT filer_gstin, return_period, party_id, invoice_no, invoice_date, taxable, cgst, sgst, igst,
       count(*) AS copies, list_sort(list(line_id)) AS line_ids
FROM ({{purchase_books_normalize}})
GROUP BY ALL HAVING count(*) >= 2
