-- Per scope and supplier, books and portal totals net of credit notes, the
-- name on the last portal row, and the within-10-rupees verdict.
WITH books AS (
  SELECT filer_gstin, return_period, gstin AS party_id,
         CAST(basic_value AS DECIMAL(18,2)) AS taxable, CAST(cgst AS DECIMAL(18,2)) AS cgst,
         CAST(sgst AS DECIMAL(18,2)) AS sgst, CAST(igst AS DECIMAL(18,2)) AS igst
  FROM purchase_books WHERE gstin IS NOT NULL
),
portal_rows AS (
  SELECT 0 AS part, line_id, filer_gstin, return_period, supplier_gstin, trade_name, src_file, row_no, loaded_at,
         false AS neg, taxable_value, cgst, sgst, igst
  FROM (SELECT DISTINCT * FROM portal_invoices)
  UNION ALL
  SELECT 1 AS part, line_id, filer_gstin, return_period, supplier_gstin, trade_name, src_file, row_no, loaded_at,
         note_type = 'Credit Note' AS neg, taxable_value, cgst, sgst, igst
  FROM (SELECT DISTINCT * FROM portal_notes)
),
portal AS (
  SELECT filer_gstin, return_period, supplier_gstin AS party_id, trade_name, part, src_file, row_no, loaded_at,
         CASE WHEN neg THEN -CAST(taxable_value AS DECIMAL(18,2)) ELSE CAST(taxable_value AS DECIMAL(18,2)) END AS taxable,
         CASE WHEN neg THEN -CAST(cgst AS DECIMAL(18,2)) ELSE CAST(cgst AS DECIMAL(18,2)) END AS cgst,
         CASE WHEN neg THEN -CAST(sgst AS DECIMAL(18,2)) ELSE CAST(sgst AS DECIMAL(18,2)) END AS sgst,
         CASE WHEN neg THEN -CAST(igst AS DECIMAL(18,2)) ELSE CAST(igst AS DECIMAL(18,2)) END AS igst
  FROM portal_rows WHERE supplier_gstin IS NOT NULL
),
tb AS (
  SELECT filer_gstin, return_period, party_id,
         coalesce(sum(taxable), 0) AS taxable_books, coalesce(sum(cgst), 0) AS cgst_books,
         coalesce(sum(sgst), 0) AS sgst_books, coalesce(sum(igst), 0) AS igst_books
  FROM books GROUP BY ALL
),
tp AS (
  SELECT filer_gstin, return_period, party_id,
         coalesce(sum(taxable), 0) AS taxable_portal, coalesce(sum(cgst), 0) AS cgst_portal,
         coalesce(sum(sgst), 0) AS sgst_portal, coalesce(sum(igst), 0) AS igst_portal,
         arg_max_null(trade_name, (loaded_at, src_file, part, row_no)) AS party_name
  FROM portal GROUP BY ALL
),
j AS (
  SELECT coalesce(tb.filer_gstin, tp.filer_gstin) AS filer_gstin,
         coalesce(tb.return_period, tp.return_period) AS return_period,
         coalesce(tb.party_id, tp.party_id) AS party_id,
         CASE WHEN tp.party_id IS NULL THEN '' ELSE tp.party_name END AS party_name,
         CAST(coalesce(taxable_books, 0) AS DECIMAL(28,2)) AS taxable_books,
         CAST(coalesce(cgst_books, 0) AS DECIMAL(28,2)) AS cgst_books,
         CAST(coalesce(sgst_books, 0) AS DECIMAL(28,2)) AS sgst_books,
         CAST(coalesce(igst_books, 0) AS DECIMAL(28,2)) AS igst_books,
         CAST(coalesce(taxable_portal, 0) AS DECIMAL(28,2)) AS taxable_portal,
         CAST(coalesce(cgst_portal, 0) AS DECIMAL(28,2)) AS cgst_portal,
         CAST(coalesce(sgst_portal, 0) AS DECIMAL(28,2)) AS sgst_portal,
         CAST(coalesce(igst_portal, 0) AS DECIMAL(28,2)) AS igst_portal
  FROM tb FULL OUTER JOIN tp
    ON tb.filer_gstin = tp.filer_gstin AND tb.return_period = tp.return_period AND tb.party_id = tp.party_id
)
SELECT *,
       abs(taxable_books - taxable_portal) <= 10
       AND abs((cgst_books + sgst_books + igst_books) - (cgst_portal + sgst_portal + igst_portal)) <= 10 AS is_same
FROM j
