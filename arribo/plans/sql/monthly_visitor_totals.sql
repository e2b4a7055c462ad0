-- Visitors and report rows per year and month number.
SELECT year, month_no, CAST(sum(total) AS BIGINT) AS total_visitors, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, CASE lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) WHEN 'enero' THEN 1 WHEN 'febrero' THEN 2 WHEN 'marzo' THEN 3 WHEN 'abril' THEN 4 WHEN 'mayo' THEN 5 WHEN 'junio' THEN 6 WHEN 'julio' THEN 7 WHEN 'agosto' THEN 8 WHEN 'septiembre' THEN 9 WHEN 'octubre' THEN 10 WHEN 'noviembre' THEN 11 WHEN 'diciembre' THEN 12 ELSE CASE WHEN regexp_full_match(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')), '[0-9]{1,2}') AND TRY_CAST(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS INTEGER) END END AS month_no, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total
      FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL)
GROUP BY year, month_no
