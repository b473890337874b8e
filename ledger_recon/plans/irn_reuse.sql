-- E-invoice numbers on two or more distinct portal documents.
WITH ids AS (
  SELECT DISTINCT irn, line_id FROM (SELECT irn, line_id FROM portal_invoices UNION ALL SELECT irn, line_id FROM portal_notes)
  WHERE irn IS NOT NULL
)
SELECT irn, count(*) AS documents, list_sort(list(line_id)) AS line_ids FROM ids GROUP BY irn HAVING count(*) >= 2
