-- Header layout, data lines and short lines per exported file.
WITH h AS (
  SELECT source_file,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ',') AS header_fields
  FROM arrival_csv_lines WHERE line_no = 1
), d AS (
  SELECT source_file,
         length(u) - length(replace(u, ',', '')) + 1 AS fields
  FROM (SELECT source_file, regexp_replace(regexp_replace(line, '\r$', ''), '"([^"]|"")*("|$)', '', 'g') AS u
        FROM arrival_csv_lines WHERE line_no > 1)
)
SELECT h.source_file, h.header_fields,
       list_contains(h.header_fields, 'Indefinido') AS has_unspecified,
       CASE WHEN list_contains(h.header_fields, 'Codigo Iso 3166') THEN 'Codigo Iso 3166'
            WHEN list_contains(h.header_fields, 'Código Iso 3166') THEN 'Código Iso 3166'
            WHEN list_contains(h.header_fields, 'Codigo_Iso') THEN 'Codigo_Iso' END AS iso_header,
       CAST(count(d.fields) AS BIGINT) AS data_lines,
       CAST(count(*) FILTER (WHERE d.fields < len(h.header_fields)) AS BIGINT) AS short_lines
FROM h LEFT JOIN d ON h.source_file = d.source_file
GROUP BY h.source_file, h.header_fields
