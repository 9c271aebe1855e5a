-- Daily answers per status, with how many carried all five readings.
WITH polls AS (
    SELECT DISTINCT response_id, requested_at, status, CASE WHEN json_valid(body) THEN body END AS j
    FROM responses
),
checked AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT'
                       AND json_type(j, '$.data.values') = 'OBJECT'
                       AND list_has_all(json_keys(j, '$.data.values'),
                                        ['temperature', 'humidity', 'windSpeed', 'windDirection', 'rainIntensity']),
                       false) AS ok
    FROM polls
)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, status,
       count(*) AS responses,
       count(*) FILTER (WHERE ok) AS valid
FROM checked
GROUP BY 1, 2
