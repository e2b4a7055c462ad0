-- Each nationality's visitors and share of all visitors.
WITH s AS (
  SELECT nationality, CAST(sum(total) AS BIGINT) AS total_visitors
  FROM (SELECT nationality, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL)
  GROUP BY nationality
)
SELECT nationality, total_visitors,
       100.0 * total_visitors / NULLIF((SELECT sum(total_visitors) FROM s), 0) AS share_pct
FROM s
