-- One row per normalized request term; the newest registration wins.
WITH keyed AS (
    SELECT *, lower(trim(location)) AS term,
           row_number() OVER (PARTITION BY lower(trim(location)) ORDER BY added_at DESC, location_id DESC) AS rn,
           count(*) OVER (PARTITION BY lower(trim(location))) AS versions
    FROM locations
)
SELECT term AS location, location_id, trim(city_name) AS city_name, country_code, active, added_at, versions
FROM keyed
WHERE rn = 1
