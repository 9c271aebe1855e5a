-- Per distinct response: the five readings under data.values when they are JSON numbers.
WITH polls AS (
    SELECT DISTINCT response_id, location, CASE WHEN json_valid(body) THEN body END AS j FROM responses
),
ok AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM polls)
SELECT response_id, location,
       CASE WHEN is_object AND json_type(j, '$.data.values.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.data.values.temperature') AS DOUBLE) END AS Temperature,
       CASE WHEN is_object AND json_type(j, '$.data.values.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.data.values.humidity') AS DOUBLE) END AS Humidity,
       CASE WHEN is_object AND json_type(j, '$.data.values.windSpeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.data.values.windSpeed') AS DOUBLE) END AS WindSpeed,
       CASE WHEN is_object AND json_type(j, '$.data.values.windDirection') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.data.values.windDirection') AS DOUBLE) END AS WindDirection,
       CASE WHEN is_object AND json_type(j, '$.data.values.rainIntensity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.data.values.rainIntensity') AS DOUBLE) END AS RainIntensity
FROM ok
