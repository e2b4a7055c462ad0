-- Rows revising a month earlier than their file's period.
WITH r AS (
  SELECT source_file, line_no, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, CASE lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) WHEN 'enero' THEN 1 WHEN 'febrero' THEN 2 WHEN 'marzo' THEN 3 WHEN 'abril' THEN 4 WHEN 'mayo' THEN 5 WHEN 'junio' THEN 6 WHEN 'julio' THEN 7 WHEN 'agosto' THEN 8 WHEN 'septiembre' THEN 9 WHEN 'octubre' THEN 10 WHEN 'noviembre' THEN 11 WHEN 'diciembre' THEN 12 ELSE CASE WHEN regexp_full_match(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')), '[0-9]{1,2}') AND TRY_CAST(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS INTEGER) END END AS month_no FROM arrivals_raw
), v AS (SELECT * FROM r WHERE year IS NOT NULL AND month_no IS NOT NULL),
c AS (SELECT source_file, year, month_no, count(*) AS n FROM v GROUP BY ALL),
f AS (
  SELECT source_file, year AS file_year, month_no AS file_month_no FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, year DESC, month_no DESC) AS rn FROM c)
  WHERE rn = 1
)
SELECT v.source_file, v.line_no, v.year, v.month_no, f.file_year, f.file_month_no
FROM v JOIN f USING (source_file)
WHERE v.year < f.file_year OR (v.year = f.file_year AND v.month_no < f.file_month_no)
