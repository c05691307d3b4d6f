-- uses: clean_pings
WITH points AS (
    SELECT * FROM clean_pings
    WHERE id IS NOT NULL AND ts IS NOT NULL AND valid
    QUALIFY row_number() OVER (
        PARTITION BY id, ts ORDER BY trip_id, latitude, longitude, speed, route_id) = 1
), pairs AS (
    SELECT *, lag(latitude) OVER w AS stop_lat, lag(longitude) OVER w AS stop_lon,
        (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS step_seconds
    FROM points
    WINDOW w AS (PARTITION BY id ORDER BY ts)
)
SELECT id AS vehicle_id, ts AS "timestamp", route_id, trip_id, latitude, longitude, speed,
    distance_m AS step_m, step_seconds,
    coalesce(distance_m * 3.6 > 120 * step_seconds, false) AS is_jump
FROM {measured_pairs}
