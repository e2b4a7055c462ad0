-- One copy of each distinct raw row.
SELECT DISTINCT source_file, line_no, loaded_at, year, month, nationality, iso_code, female, male, unspecified, total, lat_lon FROM arrivals_raw
