-- Lines with integrated tax or unequal state taxes within a state, or with state taxes between states.
SELECT * FROM (
  SELECT table_name, line_id, filer_gstin, return_period, party_id,
         CASE WHEN party_id[:2] = place THEN CASE WHEN coalesce(igst, 0) <> 0 OR coalesce(cgst, 0) <> coalesce(sgst, 0) THEN 'intra' END
              WHEN coalesce(cgst, 0) <> 0 OR coalesce(sgst, 0) <> 0 THEN 'inter' END AS problem
  FROM ({{unsigned_purchase_lines}}) WHERE party_id IS NOT NULL)
WHERE problem IS NOT NULL
