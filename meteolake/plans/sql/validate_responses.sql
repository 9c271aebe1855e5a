-- Per distinct response: the required keys absent from the object at data.values.
WITH polls AS (
    SELECT DISTINCT response_id, CASE WHEN json_valid(body) THEN body END AS j FROM responses
),
keyed AS (
    SELECT response_id,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT'
                     AND json_type(j, '$.data.values') = 'OBJECT'
                THEN json_keys(j, '$.data.values') END AS present
    FROM polls
)
SELECT response_id,
       len(list_filter(['temperature', 'humidity', 'windSpeed', 'windDirection', 'rainIntensity'],
                       lambda k: NOT list_contains(coalesce(present, []), k))) = 0 AS valid,
       list_filter(['temperature', 'humidity', 'windSpeed', 'windDirection', 'rainIntensity'],
                   lambda k: NOT list_contains(coalesce(present, []), k)) AS missing
FROM keyed
