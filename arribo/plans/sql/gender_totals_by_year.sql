-- Sums of the four parsed counts per parsed year.
SELECT year, CAST(sum(female) AS BIGINT) AS female, CAST(sum(male) AS BIGINT) AS male,
       CAST(sum(unspecified) AS BIGINT) AS unspecified, CAST(sum(total) AS BIGINT) AS total
FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(year, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, CASE WHEN regexp_full_match(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(female, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS female, CASE WHEN regexp_full_match(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(male, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS male,
             CASE WHEN regexp_full_match(regexp_replace(replace(unspecified, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(unspecified, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS unspecified, CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total FROM arrivals_raw)
GROUP BY year
