-- Count, mean, deviation and extremes of the export-cleaned columns.
WITH src AS (WITH c AS (SELECT source_file, line_no, CASE WHEN regexp_full_match(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, month, nationality, iso_code,
         CASE WHEN female IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END END AS female, CASE WHEN male IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END END AS male, coalesce(unspecified, 'Desconocido') AS unspecified,
         CASE WHEN total IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END END AS total, lat_lon
  FROM arrivals_raw)
SELECT *, CAST(female AS DOUBLE) / NULLIF(total, 0) * 100 AS female_pct FROM c)
SELECT 'year' AS column, CAST(count(year) AS BIGINT) AS count, avg(year) AS mean, CASE WHEN count(year) >= 2 THEN stddev_samp(year) END AS stddev, CAST(min(year) AS DOUBLE) AS min, CAST(max(year) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'female' AS column, CAST(count(female) AS BIGINT) AS count, avg(female) AS mean, CASE WHEN count(female) >= 2 THEN stddev_samp(female) END AS stddev, CAST(min(female) AS DOUBLE) AS min, CAST(max(female) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'male' AS column, CAST(count(male) AS BIGINT) AS count, avg(male) AS mean, CASE WHEN count(male) >= 2 THEN stddev_samp(male) END AS stddev, CAST(min(male) AS DOUBLE) AS min, CAST(max(male) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'total' AS column, CAST(count(total) AS BIGINT) AS count, avg(total) AS mean, CASE WHEN count(total) >= 2 THEN stddev_samp(total) END AS stddev, CAST(min(total) AS DOUBLE) AS min, CAST(max(total) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'female_pct' AS column, CAST(count(female_pct) AS BIGINT) AS count, avg(female_pct) AS mean, CASE WHEN count(female_pct) >= 2 THEN stddev_samp(female_pct) END AS stddev, CAST(min(female_pct) AS DOUBLE) AS min, CAST(max(female_pct) AS DOUBLE) AS max FROM src
