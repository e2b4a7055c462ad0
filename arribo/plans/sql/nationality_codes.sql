-- The zero-padded valid country code each nationality carries most often.
WITH c AS (
  SELECT nationality, lpad(regexp_replace(iso_code, '^\s+|\s+$', '', 'g'), 3, '0') AS code
  FROM arrivals_raw
  WHERE nationality IS NOT NULL AND regexp_full_match(regexp_replace(iso_code, '^\s+|\s+$', '', 'g'), '[0-9]{1,3}')
), n AS (
  SELECT nationality, code, count(*) AS n FROM c GROUP BY nationality, code
), r AS (
  SELECT *, row_number() OVER (PARTITION BY nationality ORDER BY n DESC, code) AS rn,
         sum(n) OVER (PARTITION BY nationality) AS total
  FROM n
)
SELECT nationality, code, CAST(total AS BIGINT) AS rows, 100.0 * n / total AS share_pct
FROM r WHERE rn = 1
