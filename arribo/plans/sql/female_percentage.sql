-- Female share of each row's total, in percent.
WITH c AS (SELECT source_file, line_no, CASE WHEN female IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END END AS female, CASE WHEN total IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END END AS total FROM arrivals_raw)
SELECT source_file, line_no, female, total, CAST(female AS DOUBLE) / NULLIF(total, 0) * 100 AS female_pct FROM c
