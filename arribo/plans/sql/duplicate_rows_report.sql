-- Distinct raw rows landed more than once, with their copies.
SELECT source_file, line_no, CAST(count(*) AS BIGINT) AS copies
FROM arrivals_raw
GROUP BY source_file, line_no, loaded_at, year, month, nationality, iso_code, female, male, unspecified, total, lat_lon
HAVING count(*) > 1
