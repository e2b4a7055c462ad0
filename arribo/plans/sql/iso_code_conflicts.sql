-- Nationalities with two or more distinct zero-padded valid codes.
WITH c AS (
  SELECT nationality, lpad(regexp_replace(iso_code, '^\s+|\s+$', '', 'g'), 3, '0') AS code
  FROM arrivals_raw
  WHERE nationality IS NOT NULL AND regexp_full_match(regexp_replace(iso_code, '^\s+|\s+$', '', 'g'), '[0-9]{1,3}')
)
SELECT nationality, list_sort(list_distinct(list(code))) AS codes, CAST(count(*) AS BIGINT) AS rows
FROM c GROUP BY nationality
HAVING count(DISTINCT code) >= 2
