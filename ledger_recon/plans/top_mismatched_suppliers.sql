-- The ten suppliers of each filer with the largest taxable gap over all periods.
SELECT filer_gstin, rank, party_id, abs_taxable_gap
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY filer_gstin ORDER BY abs_taxable_gap DESC, party_id) AS INT) AS rank
      FROM ({{supplier_mismatch_history}}))
WHERE rank <= 10
