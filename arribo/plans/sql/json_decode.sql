-- Every JSON message decoded into typed fields.
SELECT partition, "offset", year, month, nationality, iso_code, female, male, total, latitude, longitude
FROM (SELECT partition, "offset", timestamp,
         CASE WHEN regexp_full_match(CASE WHEN json_type(j, '$."Año"') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$."Año"') END, '[0-9]+') THEN TRY_CAST(CASE WHEN json_type(j, '$."Año"') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$."Año"') END AS INTEGER) END AS year,
         CASE WHEN json_type(j, '$."Mes"') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$."Mes"') END AS month,
         CASE WHEN json_type(j, '$."Nacionalidad"') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$."Nacionalidad"') END AS nationality,
         coalesce(CASE WHEN json_type(j, '$."Codigo Iso 3166"') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$."Codigo Iso 3166"') END, CASE WHEN json_type(j, '$."Código Iso 3166"') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(j, '$."Código Iso 3166"') END) AS iso_code,
         CASE WHEN json_type(j, '$."Femenino"') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(j, '$."Femenino"') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$."Femenino"') AS INTEGER) END AS female, CASE WHEN json_type(j, '$."Masculino"') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(j, '$."Masculino"') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$."Masculino"') AS INTEGER) END AS male, CASE WHEN json_type(j, '$."Total"') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(j, '$."Total"') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$."Total"') AS INTEGER) END AS total,
         CASE WHEN json_type(j, '$."Latitud"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$."Latitud"') AS DOUBLE) END AS latitude, CASE WHEN json_type(j, '$."Longitud"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$."Longitud"') AS DOUBLE) END AS longitude
  FROM (SELECT m.*, CASE WHEN (CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT') THEN t END AS j
  FROM (SELECT *, try(decode(value)) AS t FROM arrival_messages) m))
