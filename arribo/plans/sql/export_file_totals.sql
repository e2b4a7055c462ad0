-- Data rows and summed Total column of each exported file, the column found by its header.
WITH f AS (
  SELECT source_file, line_no,
         list_transform(
           regexp_extract_all(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''),
                              '((?:"[^"]*"|[^,"])*(?:"[^"]*$)?)(?:,|$)', 1),
           lambda field: replace(field, '"', '')) AS fields
  FROM arrival_csv_lines
), h AS (
  SELECT source_file, list_position(fields, 'Total') AS place FROM f WHERE line_no = 1
), d AS (
  SELECT f.source_file, f.line_no, CASE WHEN h.place > 0
         THEN regexp_replace(replace(f.fields[h.place], ',', ''), '^\s+|\s+$', '', 'g') END AS total
  FROM f JOIN h ON f.source_file = h.source_file
)
SELECT source_file, count(*) FILTER (line_no > 1) AS rows,
       CAST(sum(CASE WHEN regexp_full_match(total, '[+-]?[0-9]+') THEN TRY_CAST(total AS INTEGER) END)
            FILTER (line_no > 1) AS BIGINT) AS total_visitors
FROM d GROUP BY source_file
