-- Supplier totals by legal entity, the PAN in characters 3 to 12 of a GSTIN.
SELECT filer_gstin, return_period, party_id[3:12] AS pan, count(DISTINCT party_id) AS gstins,
       CAST(sum(taxable_books) AS DECIMAL(38,2)) AS taxable_books, CAST(sum(taxable_portal) AS DECIMAL(38,2)) AS taxable_portal,
       count(*) FILTER (WHERE NOT is_same) AS flagged
FROM ({{supplier_summary}}) WHERE length(party_id) = 15 GROUP BY ALL
