-- Per topic partition: messages, late messages and the largest delay.
WITH m AS (
  SELECT topic, partition, "offset", timestamp FROM arrival_messages
  UNION ALL
  SELECT topic, partition, "offset", timestamp FROM arrival_lines
), s AS (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM m
)
SELECT topic, partition, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE timestamp < seen) AS BIGINT) AS late,
       CAST(coalesce(max(floor((epoch_us(seen) - epoch_us(timestamp)) / 1000000)) FILTER (WHERE timestamp < seen), 0) AS BIGINT) AS max_delay_seconds
FROM s GROUP BY topic, partition
