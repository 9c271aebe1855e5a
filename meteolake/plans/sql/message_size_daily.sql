-- Records, NULL values, bytes and largest message per UTC day of broker time.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       sum(octet_length(value)) AS bytes,
       max(octet_length(value)) AS max_bytes
FROM messages
GROUP BY 1
