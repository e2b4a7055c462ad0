-- Top twenty nationalities by summed publish-cleaned totals.
SELECT nationality, CAST(sum(total) AS BIGINT) AS total_visitantes
FROM (SELECT nationality, CASE WHEN total IS NULL THEN 0 ELSE CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END END AS total FROM arrivals_raw)
GROUP BY nationality
ORDER BY total_visitantes DESC NULLS LAST, nationality ASC NULLS LAST
LIMIT 20
