-- Visitors per year and nationality, from the file loaded last for each period.
WITH t AS (
  SELECT regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS year,
         lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) AS month,
         lower(nfc_normalize(regexp_replace(nationality, '^\s+|\s+$', '', 'g'))) AS nationality,
         regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS total,
         source_file, line_no, loaded_at
  FROM arrivals_raw
), p AS (
  SELECT DISTINCT
         CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
         coalesce(
           nullif(list_position(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
                                 'septiembre', 'octubre', 'noviembre', 'diciembre'], month), 0),
           CASE WHEN regexp_full_match(month, '[0-9]{1,2}') AND TRY_CAST(month AS INTEGER) BETWEEN 1 AND 12
                THEN TRY_CAST(month AS INTEGER) END) AS month_no,
         nationality,
         CASE WHEN regexp_full_match(total, '[+-]?[0-9]+') THEN TRY_CAST(total AS INTEGER) END AS total,
         source_file, line_no, loaded_at
  FROM t
), r AS (
  SELECT *, dense_rank() OVER (PARTITION BY year, month_no, nationality
                               ORDER BY loaded_at DESC, source_file DESC) AS place
  FROM p WHERE year IS NOT NULL AND month_no IS NOT NULL AND nationality IS NOT NULL
)
SELECT year, nationality, CAST(sum(total) AS BIGINT) AS total_visitors, count(DISTINCT month_no) AS months
FROM r WHERE place = 1 GROUP BY year, nationality
