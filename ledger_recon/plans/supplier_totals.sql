-- Per scope, side and supplier: lines and sums, duplicates included, credit notes signed.
WITH l AS ({{purchase_lines}})
SELECT filer_gstin, return_period, CASE s WHEN 'b' THEN 'books' ELSE 'portal' END AS side, party_id,
       count(*) AS lines,
       CAST(coalesce(sum(taxable), 0) AS DECIMAL(28,2)) AS taxable, CAST(coalesce(sum(cgst), 0) AS DECIMAL(28,2)) AS cgst,
       CAST(coalesce(sum(sgst), 0) AS DECIMAL(28,2)) AS sgst, CAST(coalesce(sum(igst), 0) AS DECIMAL(28,2)) AS igst
FROM l GROUP BY ALL
