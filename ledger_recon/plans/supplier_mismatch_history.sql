-- Per filer and supplier over all periods: periods present and flagged, and the total taxable gap.
WITH dated AS (SELECT *, return_period[3:] || return_period[:2] AS month FROM ({{supplier_summary}}))
SELECT filer_gstin, party_id, count(*) AS periods, count(*) FILTER (WHERE NOT is_same) AS flagged_periods,
       CAST(sum(abs(taxable_books - taxable_portal)) AS DECIMAL(38,2)) AS abs_taxable_gap,
       arg_min(return_period, month) AS first_period, arg_max(return_period, month) AS last_period
FROM dated GROUP BY ALL
