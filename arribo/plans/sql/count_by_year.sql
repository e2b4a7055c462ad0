-- Report rows per parsed year, NULL year first.
SELECT year, CAST(count(*) AS BIGINT) AS count
FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL)
GROUP BY year
ORDER BY year NULLS FIRST
