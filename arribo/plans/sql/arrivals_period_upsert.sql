-- Newest landed row per year, month number and nationality.
WITH p AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, CASE lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) WHEN 'enero' THEN 1 WHEN 'febrero' THEN 2 WHEN 'marzo' THEN 3 WHEN 'abril' THEN 4 WHEN 'mayo' THEN 5 WHEN 'junio' THEN 6 WHEN 'julio' THEN 7 WHEN 'agosto' THEN 8 WHEN 'septiembre' THEN 9 WHEN 'octubre' THEN 10 WHEN 'noviembre' THEN 11 WHEN 'diciembre' THEN 12 ELSE CASE WHEN regexp_full_match(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')), '[0-9]{1,2}') AND TRY_CAST(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS INTEGER) END END AS month_no, nationality, iso_code,
         CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS female, CASE WHEN regexp_full_match(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS male, CASE WHEN regexp_full_match(regexp_replace(replace(unspecified, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(unspecified, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS unspecified, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total,
         source_file, line_no, loaded_at
  FROM arrivals_raw
), k AS (
  SELECT *, row_number() OVER (PARTITION BY year, month_no, nationality
                               ORDER BY loaded_at DESC, source_file DESC, line_no DESC) AS rn
  FROM p WHERE year IS NOT NULL AND month_no IS NOT NULL AND nationality IS NOT NULL
)
SELECT year, month_no, nationality, iso_code, female, male, unspecified, total, source_file, line_no, loaded_at
FROM k WHERE rn = 1
