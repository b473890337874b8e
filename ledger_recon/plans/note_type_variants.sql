-- Notes that read as credit notes but are not typed exactly 'Credit Note'.
SELECT DISTINCT line_id, filer_gstin, return_period, supplier_gstin AS party_id, note_type,
       CAST(taxable_value AS DECIMAL(18,2)) AS taxable
FROM portal_notes
WHERE lower(regexp_replace(note_type, '^\s+|\s+$', '', 'g')) = 'credit note' AND note_type <> 'Credit Note'
