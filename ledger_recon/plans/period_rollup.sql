-- Purchase value and tax of both sides by month, quarter and financial year (April to March).
WITH lines AS (
  SELECT *, coalesce(cgst, 0) + coalesce(sgst, 0) + coalesce(igst, 0) AS tax,
         CAST(return_period[3:] AS INT) - CASE WHEN CAST(return_period[:2] AS INT) < 4 THEN 1 ELSE 0 END AS y,
         (CAST(return_period[:2] AS INT) + 8) % 12 // 3 + 1 AS q
  FROM ({{purchase_lines}})
),
labelled AS (
  SELECT *, y || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS year FROM lines
),
grains AS (
  SELECT 'month' AS grain, return_period AS label, * EXCLUDE (return_period) FROM labelled
  UNION ALL SELECT 'quarter', 'Q' || q || ' ' || year, * EXCLUDE (return_period) FROM labelled
  UNION ALL SELECT 'year', year, * EXCLUDE (return_period) FROM labelled
)
SELECT filer_gstin, grain, label,
       CAST(coalesce(sum(taxable) FILTER (WHERE s = 'b'), 0) AS DECIMAL(38,2)) AS taxable_books,
       CAST(coalesce(sum(tax) FILTER (WHERE s = 'b'), 0) AS DECIMAL(38,2)) AS tax_books,
       CAST(coalesce(sum(taxable) FILTER (WHERE s = 'p'), 0) AS DECIMAL(38,2)) AS taxable_portal,
       CAST(coalesce(sum(tax) FILTER (WHERE s = 'p'), 0) AS DECIMAL(38,2)) AS tax_portal
FROM grains GROUP BY filer_gstin, grain, label
