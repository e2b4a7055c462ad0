-- Messages per nationality (third field) over the delimited topic.
SELECT string_split(t, ',')[3] AS nationality, CAST(count(*) AS BIGINT) AS count
FROM (SELECT *, try(decode(value)) AS t FROM arrival_lines)
GROUP BY 1
