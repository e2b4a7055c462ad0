-- Export-cleaned rows with a total above 50000.
SELECT * FROM (
WITH c AS (SELECT source_file, line_no, CASE WHEN regexp_full_match(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, month, nationality, iso_code,
         CASE WHEN female IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END END AS female, CASE WHEN male IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END END AS male, coalesce(unspecified, 'Desconocido') AS unspecified,
         CASE WHEN total IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END END AS total, lat_lon
  FROM arrivals_raw)
SELECT *, CAST(female AS DOUBLE) / NULLIF(total, 0) * 100 AS female_pct FROM c) WHERE total > 50000
