-- Every row with its own valid country code, or else its nationality's most frequent one.
WITH c AS (
  SELECT source_file, line_no, nationality,
         CASE WHEN regexp_full_match(regexp_replace(iso_code, '^\s+|\s+$', '', 'g'), '[0-9]{1,3}')
              THEN lpad(regexp_replace(iso_code, '^\s+|\s+$', '', 'g'), 3, '0') END AS own
  FROM arrivals_raw
), n AS (
  SELECT nationality, own, count(*) AS n FROM c
  WHERE nationality IS NOT NULL AND own IS NOT NULL GROUP BY nationality, own
), u AS (
  SELECT nationality, own AS usual FROM n
  QUALIFY row_number() OVER (PARTITION BY nationality ORDER BY n DESC, own) = 1
)
SELECT c.source_file, c.line_no, c.nationality, coalesce(own, usual) AS iso_code,
       own IS NULL AND usual IS NOT NULL AS repaired
FROM c LEFT JOIN u ON c.nationality = u.nationality
