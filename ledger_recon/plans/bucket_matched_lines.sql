-- Lines of flagged suppliers that meet lines of the same amount bucket opposite, and how many.
WITH lines AS ({{flagged_purchase_lines}})
SELECT a.line_id, CASE a.s WHEN 'b' THEN 'books' ELSE 'portal' END AS side, a.filer_gstin, a.return_period, a.party_id,
       CAST(a.bucket AS DECIMAL(18,0)) AS bucket, count(*) AS partners
FROM lines a JOIN lines o ON o.s <> a.s AND o.filer_gstin = a.filer_gstin AND o.return_period = a.return_period
                         AND o.party_id = a.party_id AND o.bucket IS NOT DISTINCT FROM a.bucket
GROUP BY a.line_id, a.part, a.s, a.filer_gstin, a.return_period, a.party_id, a.bucket
