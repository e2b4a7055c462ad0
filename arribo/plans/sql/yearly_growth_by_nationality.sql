-- Each nationality's yearly visitors against the year before.
WITH y AS (
  SELECT nationality, year, CAST(sum(total) AS BIGINT) AS total_visitors
  FROM (SELECT nationality, CASE WHEN regexp_full_match(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL)
  WHERE year IS NOT NULL AND nationality IS NOT NULL
  GROUP BY nationality, year
)
SELECT a.nationality, a.year, a.total_visitors, b.total_visitors AS previous_total,
       100.0 * (a.total_visitors - b.total_visitors) / NULLIF(b.total_visitors, 0) AS growth_pct
FROM y a LEFT JOIN y b ON a.nationality = b.nationality AND b.year = a.year - 1
