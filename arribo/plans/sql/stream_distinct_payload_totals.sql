-- Sum of JSON totals per nationality, each distinct payload once.
WITH d AS (SELECT DISTINCT value FROM arrival_messages),
j AS (
  SELECT CASE WHEN (CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT') THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM d)
)
SELECT nationality, CAST(sum(total) AS BIGINT) AS total_visitantes, CAST(count(*) AS BIGINT) AS payloads
FROM (SELECT CASE WHEN json_type(j, '$."Nacionalidad"') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$."Nacionalidad"') END AS nationality, CASE WHEN json_type(j, '$."Total"') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(j, '$."Total"') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$."Total"') AS INTEGER) END AS total FROM j)
GROUP BY nationality
