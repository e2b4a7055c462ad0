-- Largest and smallest parsed total over report rows.
SELECT max(total) AS max_entradas, min(total) AS min_entradas
FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS total FROM arrivals_raw WHERE total IS NOT NULL AND iso_code IS NOT NULL)
