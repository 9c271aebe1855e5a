-- Offset range, record count and broker-time range per topic partition.
SELECT topic, partition,
       min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM messages
GROUP BY topic, partition
