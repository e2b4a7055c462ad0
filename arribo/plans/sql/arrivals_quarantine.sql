-- Raw rows failing validation, with the failed checks in order.
WITH r AS (
  SELECT source_file, line_no,
         list_filter([
           CASE WHEN year IS NULL OR NOT regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[0-9]{4}') THEN 'year' END,
           CASE WHEN month IS NULL OR (CASE lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) WHEN 'enero' THEN 1 WHEN 'febrero' THEN 2 WHEN 'marzo' THEN 3 WHEN 'abril' THEN 4 WHEN 'mayo' THEN 5 WHEN 'junio' THEN 6 WHEN 'julio' THEN 7 WHEN 'agosto' THEN 8 WHEN 'septiembre' THEN 9 WHEN 'octubre' THEN 10 WHEN 'noviembre' THEN 11 WHEN 'diciembre' THEN 12 ELSE CASE WHEN regexp_full_match(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')), '[0-9]{1,2}') AND TRY_CAST(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS INTEGER) END END) IS NULL THEN 'month' END,
           CASE WHEN nationality IS NULL OR regexp_replace(nationality, '^\s+|\s+$', '', 'g') = '' THEN 'nationality' END,
           CASE WHEN iso_code IS NULL OR NOT regexp_full_match(iso_code, '[0-9]{1,3}') THEN 'iso_code' END,
           CASE WHEN (female IS NULL OR CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END IS NULL) THEN 'female' END,
           CASE WHEN (male IS NULL OR CASE WHEN regexp_full_match(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END IS NULL) THEN 'male' END,
           CASE WHEN (total IS NULL OR CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END IS NULL) THEN 'total' END,
           CASE WHEN unspecified IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(replace(unspecified, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(unspecified, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END IS NULL THEN 'unspecified' END,
           CASE WHEN lat_lon IS NULL OR (CASE WHEN (len(string_split(lat_lon, ',')) = 2 AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(regexp_replace(string_split(lat_lon, ',')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'lat_lon' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM arrivals_raw
)
SELECT source_file, line_no, reasons FROM r WHERE len(reasons) > 0
