-- Valued periods by parsed amount, largest first.
SELECT period_id, CASE WHEN regexp_full_match(regexp_replace(replace(amount, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(amount, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount, unit, valid_from, valid_to
FROM valued_periods
ORDER BY amount DESC NULLS LAST, period_id
