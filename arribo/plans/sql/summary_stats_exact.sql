-- Statistics with exact discrete quartiles of the report columns.
WITH src AS (SELECT source_file, line_no, CASE WHEN regexp_full_match(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, month, nationality, iso_code,
         CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS female, CASE WHEN regexp_full_match(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS male, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total, lat_lon
  FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL)
SELECT 'year' AS column, CAST(count(year) AS BIGINT) AS count, avg(year) AS mean, CASE WHEN count(year) >= 2 THEN stddev_samp(year) END AS stddev, CAST(min(year) AS DOUBLE) AS min, CAST(percentile_disc(0.25) WITHIN GROUP (ORDER BY year) AS DOUBLE) AS p25, CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY year) AS DOUBLE) AS p50, CAST(percentile_disc(0.75) WITHIN GROUP (ORDER BY year) AS DOUBLE) AS p75, CAST(max(year) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'female' AS column, CAST(count(female) AS BIGINT) AS count, avg(female) AS mean, CASE WHEN count(female) >= 2 THEN stddev_samp(female) END AS stddev, CAST(min(female) AS DOUBLE) AS min, CAST(percentile_disc(0.25) WITHIN GROUP (ORDER BY female) AS DOUBLE) AS p25, CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY female) AS DOUBLE) AS p50, CAST(percentile_disc(0.75) WITHIN GROUP (ORDER BY female) AS DOUBLE) AS p75, CAST(max(female) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'male' AS column, CAST(count(male) AS BIGINT) AS count, avg(male) AS mean, CASE WHEN count(male) >= 2 THEN stddev_samp(male) END AS stddev, CAST(min(male) AS DOUBLE) AS min, CAST(percentile_disc(0.25) WITHIN GROUP (ORDER BY male) AS DOUBLE) AS p25, CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY male) AS DOUBLE) AS p50, CAST(percentile_disc(0.75) WITHIN GROUP (ORDER BY male) AS DOUBLE) AS p75, CAST(max(male) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'total' AS column, CAST(count(total) AS BIGINT) AS count, avg(total) AS mean, CASE WHEN count(total) >= 2 THEN stddev_samp(total) END AS stddev, CAST(min(total) AS DOUBLE) AS min, CAST(percentile_disc(0.25) WITHIN GROUP (ORDER BY total) AS DOUBLE) AS p25, CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY total) AS DOUBLE) AS p50, CAST(percentile_disc(0.75) WITHIN GROUP (ORDER BY total) AS DOUBLE) AS p75, CAST(max(total) AS DOUBLE) AS max FROM src
