-- Per scope and supplier, the trade name on the last portal row (invoices before notes).
WITH r AS (
  SELECT filer_gstin, return_period, supplier_gstin, trade_name, loaded_at, src_file, 0 AS part, row_no FROM portal_invoices
  UNION ALL
  SELECT filer_gstin, return_period, supplier_gstin, trade_name, loaded_at, src_file, 1 AS part, row_no FROM portal_notes
)
SELECT filer_gstin, return_period, supplier_gstin AS party_id,
       arg_max_null(trade_name, (loaded_at, src_file, part, row_no)) AS party_name
FROM r WHERE supplier_gstin IS NOT NULL GROUP BY ALL
