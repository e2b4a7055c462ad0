-- Stored spellings sharing a trimmed, NFC, lower-cased form.
WITH s AS (
  SELECT nationality AS spelling, CAST(count(*) AS BIGINT) AS rows,
         lower(nfc_normalize(regexp_replace(nationality, '^\s+|\s+$', '', 'g'))) AS folded
  FROM arrivals_raw WHERE nationality IS NOT NULL
  GROUP BY nationality
)
SELECT folded, spelling, rows FROM s
WHERE folded IN (SELECT folded FROM s GROUP BY folded HAVING count(*) >= 2)
