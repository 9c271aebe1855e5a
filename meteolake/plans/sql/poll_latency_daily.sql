-- Daily answer times per request term.
WITH polls AS (SELECT DISTINCT response_id, location, requested_at, received_at FROM responses)
SELECT lower(trim(location)) AS term,
       CAST(timezone('UTC', requested_at) AS DATE) AS day,
       count(*) AS polls,
       avg((epoch_us(received_at) - epoch_us(requested_at)) / 1e6) AS latency_avg,
       max((epoch_us(received_at) - epoch_us(requested_at)) / 1e6) AS latency_max,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 > 600) AS late
FROM polls
GROUP BY 1, 2
