-- Female share per nationality over rows where both counts parse.
WITH p AS (SELECT nationality, CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS female, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total FROM arrivals_raw),
s AS (
  SELECT nationality, CAST(sum(female) AS BIGINT) AS female, CAST(sum(total) AS BIGINT) AS total
  FROM p WHERE female IS NOT NULL AND total IS NOT NULL GROUP BY nationality
)
SELECT nationality, female, total, 100.0 * female / NULLIF(total, 0) AS female_pct FROM s
