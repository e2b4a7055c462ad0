-- Latitude and longitude from the coordinate text.
SELECT source_file, line_no, CASE WHEN (len(string_split(lat_lon, ',')) = 2 AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(regexp_replace(string_split(lat_lon, ',')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude, CASE WHEN (len(string_split(lat_lon, ',')) = 2 AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(regexp_replace(string_split(lat_lon, ',')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude
FROM arrivals_raw
