-- Each distinct response labelled with the newest registration of its request term.
WITH winners AS (
    SELECT lower(trim(location)) AS term, location_id, trim(city_name) AS city_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(trim(location)) ORDER BY added_at DESC, location_id DESC) AS rn
        FROM locations
    )
    WHERE rn = 1
),
polls AS (SELECT DISTINCT response_id, location FROM responses)
SELECT p.response_id, w.location_id, w.city_name AS CityName
FROM polls p LEFT JOIN winners w ON lower(trim(p.location)) = w.term
