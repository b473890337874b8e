-- Purchase lines of flagged suppliers with their amount bucket (tens, ties to even).
SELECT l.*, round_even(l.taxable, -1) AS bucket, f.party_name
FROM ({{purchase_lines}}) l JOIN (SELECT * FROM ({{supplier_summary}}) WHERE NOT is_same) f USING (filer_gstin, return_period, party_id)
