-- First copy (by broker time, partition, offset) of every distinct value; NULL values form one group.
SELECT partition, "offset", copies
FROM (
    SELECT partition, "offset",
           row_number() OVER (PARTITION BY value ORDER BY "timestamp", partition, "offset") AS rn,
           count(*) OVER (PARTITION BY value) AS copies
    FROM messages
)
WHERE rn = 1
