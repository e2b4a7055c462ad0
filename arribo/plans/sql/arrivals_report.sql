-- The cleaned report table.
SELECT source_file, line_no, CASE WHEN regexp_full_match(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, month, nationality, iso_code,
       CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS female, CASE WHEN regexp_full_match(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS male, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total, lat_lon
FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL
