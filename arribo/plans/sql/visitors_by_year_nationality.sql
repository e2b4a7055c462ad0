-- Visitors and report rows per year and nationality.
SELECT year, nationality, CAST(sum(total) AS BIGINT) AS total_visitors, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, nationality, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL)
GROUP BY year, nationality
