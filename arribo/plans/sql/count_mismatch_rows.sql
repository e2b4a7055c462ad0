-- Rows whose parsed counts do not add up to the total.
WITH p AS (
  SELECT source_file, line_no, unspecified AS raw_unspecified,
         CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS female, CASE WHEN regexp_full_match(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS male, CASE WHEN regexp_full_match(regexp_replace(replace(unspecified, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(unspecified, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS u, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total
  FROM arrivals_raw
)
SELECT source_file, line_no, female, male, coalesce(u, 0) AS unspecified, total,
       CAST(total AS BIGINT) - (CAST(female AS BIGINT) + CAST(male AS BIGINT) + CAST(coalesce(u, 0) AS BIGINT)) AS difference
FROM p
WHERE female IS NOT NULL AND male IS NOT NULL AND total IS NOT NULL
  AND (raw_unspecified IS NULL OR u IS NOT NULL)
  AND CAST(total AS BIGINT) <> CAST(female AS BIGINT) + CAST(male AS BIGINT) + CAST(coalesce(u, 0) AS BIGINT)
