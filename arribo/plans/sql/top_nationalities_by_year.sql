-- The ten nationalities with the most visitors within each year.
WITH s AS (
  SELECT year, nationality, CAST(sum(total) AS BIGINT) AS total_visitors
  FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, nationality, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL)
  WHERE year IS NOT NULL
  GROUP BY year, nationality
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_visitors DESC NULLS LAST, nationality ASC NULLS LAST) AS INTEGER) AS rank
  FROM s
)
SELECT year, rank, nationality, total_visitors FROM r WHERE rank <= 10
