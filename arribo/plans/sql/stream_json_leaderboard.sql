-- Top twenty nationalities by summed JSON totals.
SELECT nationality, total_visitantes
FROM (SELECT nationality, CAST(sum(total) AS BIGINT) AS total_visitantes
  FROM (SELECT CASE WHEN json_type(j, '$."Nacionalidad"') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$."Nacionalidad"') END AS nationality, CASE WHEN json_type(j, '$."Total"') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(j, '$."Total"') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$."Total"') AS INTEGER) END AS total FROM (SELECT m.*, CASE WHEN (CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT') THEN t END AS j
  FROM (SELECT *, try(decode(value)) AS t FROM arrival_messages) m))
  GROUP BY nationality)
ORDER BY total_visitantes DESC NULLS LAST, nationality ASC NULLS LAST
LIMIT 20
