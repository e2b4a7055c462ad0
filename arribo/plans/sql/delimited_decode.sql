-- Every delimited message split into seven fields.
SELECT partition, "offset", year, month, nationality, iso_code, female, male, total
FROM (SELECT partition, "offset", timestamp,
         string_split(t, ',')[1] AS year, string_split(t, ',')[2] AS month, string_split(t, ',')[3] AS nationality, string_split(t, ',')[4] AS iso_code,
         CASE WHEN regexp_full_match(regexp_replace(string_split(t, ',')[5], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(t, ',')[5], '^\s+|\s+$', '', 'g') AS INTEGER) END AS female, CASE WHEN regexp_full_match(regexp_replace(string_split(t, ',')[6], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(t, ',')[6], '^\s+|\s+$', '', 'g') AS INTEGER) END AS male, CASE WHEN regexp_full_match(regexp_replace(string_split(t, ',')[7], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(t, ',')[7], '^\s+|\s+$', '', 'g') AS INTEGER) END AS total
  FROM (SELECT *, try(decode(value)) AS t FROM arrival_lines))
