-- Rows, NULLs, invalid and distinct values per raw column.
SELECT 'year' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE year IS NOT NULL AND NOT regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}')) AS BIGINT) AS invalid, CAST(count(DISTINCT year) AS BIGINT) AS distinct_values FROM arrivals_raw
UNION ALL
SELECT 'month' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE month IS NOT NULL AND (CASE lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) WHEN 'enero' THEN 1 WHEN 'febrero' THEN 2 WHEN 'marzo' THEN 3 WHEN 'abril' THEN 4 WHEN 'mayo' THEN 5 WHEN 'junio' THEN 6 WHEN 'julio' THEN 7 WHEN 'agosto' THEN 8 WHEN 'septiembre' THEN 9 WHEN 'octubre' THEN 10 WHEN 'noviembre' THEN 11 WHEN 'diciembre' THEN 12 ELSE CASE WHEN regexp_full_match(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')), '[0-9]{1,2}') AND TRY_CAST(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS INTEGER) END END) IS NULL) AS BIGINT) AS invalid, CAST(count(DISTINCT month) AS BIGINT) AS distinct_values FROM arrivals_raw
UNION ALL
SELECT 'nationality' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE nationality IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE nationality IS NOT NULL AND regexp_replace(nationality, '^\s+|\s+$', '', 'g') = '') AS BIGINT) AS invalid, CAST(count(DISTINCT nationality) AS BIGINT) AS distinct_values FROM arrivals_raw
UNION ALL
SELECT 'iso_code' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE iso_code IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE iso_code IS NOT NULL AND NOT regexp_full_match(iso_code, '[0-9]{1,3}')) AS BIGINT) AS invalid, CAST(count(DISTINCT iso_code) AS BIGINT) AS distinct_values FROM arrivals_raw
UNION ALL
SELECT 'female' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE female IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE female IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS BIGINT) AS invalid, CAST(count(DISTINCT female) AS BIGINT) AS distinct_values FROM arrivals_raw
UNION ALL
SELECT 'male' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE male IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE male IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS BIGINT) AS invalid, CAST(count(DISTINCT male) AS BIGINT) AS distinct_values FROM arrivals_raw
UNION ALL
SELECT 'unspecified' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE unspecified IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE unspecified IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(unspecified, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(unspecified, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS BIGINT) AS invalid, CAST(count(DISTINCT unspecified) AS BIGINT) AS distinct_values FROM arrivals_raw
UNION ALL
SELECT 'total' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE total IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE total IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) AS BIGINT) AS invalid, CAST(count(DISTINCT total) AS BIGINT) AS distinct_values FROM arrivals_raw
UNION ALL
SELECT 'lat_lon' AS column, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE lat_lon IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE lat_lon IS NOT NULL AND (CASE WHEN (len(string_split(lat_lon, ',')) = 2 AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(regexp_replace(string_split(lat_lon, ',')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL) AS BIGINT) AS invalid, CAST(count(DISTINCT lat_lon) AS BIGINT) AS distinct_values FROM arrivals_raw
