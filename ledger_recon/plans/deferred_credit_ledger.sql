-- Input tax booked but not yet seen on the portal, rolled forward by month.
WITH lines AS (
  SELECT *, CAST(return_period[3:] AS INT) * 12 + CAST(return_period[:2] AS INT) - 1 AS month FROM ({{numbered_lines}})
),
seen AS (SELECT filer_gstin, party_id, norm_no, min(month) AS first_month FROM lines WHERE s = 'p' AND norm_no <> '' GROUP BY ALL),
entries AS (
  SELECT b.filer_gstin, b.month, coalesce(b.cgst, 0) + coalesce(b.sgst, 0) + coalesce(b.igst, 0) AS tax,
         greatest(b.month, seen.first_month) AS released_month, seen.first_month
  FROM lines b LEFT JOIN seen ON seen.filer_gstin = b.filer_gstin AND seen.party_id = b.party_id AND seen.norm_no = b.norm_no
  WHERE b.s = 'b'
),
months AS (SELECT filer_gstin, unnest(range(min(month), max(month) + 1)) AS month FROM lines GROUP BY filer_gstin),
flows AS (
  SELECT m.filer_gstin, m.month,
         coalesce((SELECT sum(tax) FROM entries e WHERE e.filer_gstin = m.filer_gstin AND e.month = m.month), 0) AS booked,
         coalesce((SELECT sum(tax) FROM entries e WHERE e.filer_gstin = m.filer_gstin AND e.released_month = m.month
                   AND e.first_month IS NOT NULL), 0) AS released
  FROM months m
),
rolled AS (SELECT *, sum(booked - released) OVER (PARTITION BY filer_gstin ORDER BY month) AS closing FROM flows)
SELECT filer_gstin, lpad(CAST(month % 12 + 1 AS VARCHAR), 2, '0') || CAST(month // 12 AS VARCHAR) AS return_period,
       CAST(closing - booked + released AS DECIMAL(38,2)) AS opening, CAST(booked AS DECIMAL(38,2)) AS booked,
       CAST(released AS DECIMAL(38,2)) AS released, CAST(closing AS DECIMAL(38,2)) AS closing
FROM rolled
