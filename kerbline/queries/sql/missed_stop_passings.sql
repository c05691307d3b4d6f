-- uses: vehicle_tracks stop_times_dedup valid_stops stop_proximity
WITH steps AS (
    SELECT *, lag(latitude) OVER w AS lat_before, lag(longitude) OVER w AS lon_before,
        lag("timestamp") OVER w AS time_before
    FROM vehicle_tracks
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp")
    QUALIFY lag(trip_id) OVER w = trip_id
), pairs AS (
    FROM vehicle_tracks JOIN stop_times_dedup USING (trip_id) JOIN valid_stops USING (stop_id)
), detected AS (
    SELECT vehicle_id, stop_id, "timestamp", "timestamp" AS time_before
    FROM {measured_pairs}
    WHERE distance_m < 20
), flat AS (
    SELECT *,
        6371000 * radians(lon_before - stop_lon) * cos(radians(stop_lat)) AS x,
        6371000 * radians(lat_before - stop_lat) AS y,
        6371000 * radians(longitude - lon_before) * cos(radians(stop_lat)) AS dx,
        6371000 * radians(latitude - lat_before) AS dy,
        -(x * dx + y * dy) / (dx ** 2 + dy ** 2) AS share
    FROM steps
    JOIN stop_times_dedup USING (trip_id)
    JOIN valid_stops USING (stop_id)
    ANTI JOIN detected at_end USING (vehicle_id, stop_id, "timestamp")
    ANTI JOIN detected at_start USING (vehicle_id, stop_id, time_before)
), passings AS (
    SELECT vehicle_id, route_id, trip_id, stop_id,
        time_before + to_seconds(floor(share * step_seconds)) AS passed_at,
        abs(x * dy - y * dx) / sqrt(dx ** 2 + dy ** 2) AS offset_m, step_m, step_seconds,
        step_m <= 500 AND step_seconds <= 120 AS is_certain
    FROM flat
    WHERE share BETWEEN 0 AND 1 AND offset_m < 20
), events AS (
    SELECT *, passed_at - lag(passed_at) OVER w > INTERVAL 25 MINUTES AS opens
    FROM (
        FROM passings
        UNION ALL BY NAME SELECT vehicle_id, stop_id, detected_at AS passed_at FROM stop_proximity
    )
    WINDOW w AS (PARTITION BY vehicle_id, stop_id ORDER BY passed_at)
), visits AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vehicle_id, stop_id ORDER BY passed_at) AS visit
    FROM events
)
SELECT * EXCLUDE (opens, visit)
FROM visits
WINDOW w AS (PARTITION BY vehicle_id, stop_id, visit)
QUALIFY bool_and(trip_id IS NOT NULL) OVER w
    AND row_number() OVER (w ORDER BY NOT is_certain, passed_at, route_id NULLS FIRST, offset_m) = 1
