-- Raw rows with both a total and a country code.
SELECT source_file, line_no, loaded_at, year, month, nationality, iso_code, female, male, unspecified, total, lat_lon FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL
