-- Per scope and supplier: credit, debit and other notes with their taxable value.
WITH n AS (
  SELECT filer_gstin, return_period, supplier_gstin AS party_id,
         CASE WHEN note_type = 'Credit Note' THEN 'credit' WHEN note_type = 'Debit Note' THEN 'debit' ELSE 'other' END AS kind,
         CAST(taxable_value AS DECIMAL(18,2)) AS taxable
  FROM (SELECT DISTINCT * FROM portal_notes)
)
SELECT filer_gstin, return_period, party_id,
       count(*) FILTER (WHERE kind = 'credit') AS credit_notes,
       CAST(coalesce(sum(taxable) FILTER (WHERE kind = 'credit'), 0) AS DECIMAL(28,2)) AS credit_taxable,
       count(*) FILTER (WHERE kind = 'debit') AS debit_notes,
       CAST(coalesce(sum(taxable) FILTER (WHERE kind = 'debit'), 0) AS DECIMAL(28,2)) AS debit_taxable,
       count(*) FILTER (WHERE kind = 'other') AS other_notes,
       CAST(coalesce(sum(taxable) FILTER (WHERE kind = 'other'), 0) AS DECIMAL(28,2)) AS other_taxable
FROM n GROUP BY ALL
