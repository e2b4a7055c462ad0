-- Visitors and most frequent point per nationality.
WITH r AS (
  SELECT nationality, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total, CASE WHEN (len(string_split(lat_lon, ',')) = 2 AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(regexp_replace(string_split(lat_lon, ',')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude, CASE WHEN (len(string_split(lat_lon, ',')) = 2 AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[1], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(regexp_replace(string_split(lat_lon, ',')[2], '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(regexp_replace(string_split(lat_lon, ',')[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude
  FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL AND nationality IS NOT NULL
), t AS (
  SELECT nationality, CAST(sum(total) AS BIGINT) AS total_visitors FROM r GROUP BY nationality
), p AS (
  SELECT nationality, latitude, longitude,
         row_number() OVER (PARTITION BY nationality ORDER BY count(*) DESC, latitude, longitude) AS rn
  FROM r WHERE latitude IS NOT NULL GROUP BY nationality, latitude, longitude
)
SELECT t.nationality, t.total_visitors, p.latitude, p.longitude
FROM t LEFT JOIN p ON t.nationality = p.nationality AND p.rn = 1
