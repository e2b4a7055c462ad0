-- Rows, reloads, load times and visitors per landed file.
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CAST(count(*) FILTER (WHERE total IS NOT NULL AND iso_code IS NOT NULL) AS BIGINT) AS report_rows,
       CAST(sum(CASE WHEN total IS NOT NULL AND iso_code IS NOT NULL THEN CASE WHEN regexp_full_match(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(total, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END END) AS BIGINT) AS total_visitors
FROM arrivals_raw
GROUP BY source_file
