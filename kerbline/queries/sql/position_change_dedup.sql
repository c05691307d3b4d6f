-- uses: clean_pings
SELECT * EXCLUDE (ts, valid)
FROM clean_pings
WHERE id IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY ts, latitude, longitude, trip_id, route_id, speed, ping_time)
QUALIFY row_number() OVER w = 1
    OR lag(latitude) OVER w IS DISTINCT FROM latitude
    OR lag(longitude) OVER w IS DISTINCT FROM longitude
