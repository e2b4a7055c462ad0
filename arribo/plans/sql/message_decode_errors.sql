-- Messages per topic and decoding outcome.
SELECT topic, kind, CAST(count(*) AS BIGINT) AS messages
FROM (SELECT topic, CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty' WHEN NOT coalesce((CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT'), false) THEN 'malformed' WHEN (json_exists(j, '$."Femenino"') AND NOT coalesce(json_type(j, '$."Femenino"') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(j, '$."Femenino"') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) OR (json_exists(j, '$."Masculino"') AND NOT coalesce(json_type(j, '$."Masculino"') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(j, '$."Masculino"') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) OR (json_exists(j, '$."Total"') AND NOT coalesce(json_type(j, '$."Total"') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(j, '$."Total"') AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) THEN 'bad_field' ELSE 'ok' END AS kind FROM (SELECT *, CASE WHEN (CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT') THEN t END AS j FROM (SELECT *, try(decode(value)) AS t FROM arrival_messages)))
GROUP BY topic, kind
UNION ALL
SELECT topic, kind, CAST(count(*) AS BIGINT) AS messages
FROM (SELECT topic, CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty' WHEN len(string_split(t, ',')) < 7 THEN 'short' WHEN len(string_split(t, ',')) > 7 THEN 'long' WHEN (string_split(t, ',')[5] <> '' AND (CASE WHEN regexp_full_match(regexp_replace(string_split(t, ',')[5], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(t, ',')[5], '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) OR (string_split(t, ',')[6] <> '' AND (CASE WHEN regexp_full_match(regexp_replace(string_split(t, ',')[6], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(t, ',')[6], '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) OR (string_split(t, ',')[7] <> '' AND (CASE WHEN regexp_full_match(regexp_replace(string_split(t, ',')[7], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(t, ',')[7], '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL) THEN 'bad_count' ELSE 'ok' END AS kind FROM (SELECT *, try(decode(value)) AS t FROM arrival_lines))
GROUP BY topic, kind
