-- uses: timed_pings valid_stops
WITH points AS (
    SELECT id AS vehicle_id, ts AS "timestamp", latitude, longitude
    FROM timed_pings
    WHERE trip_id IS NULL AND id IS NOT NULL AND ts IS NOT NULL AND valid
    QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY latitude, longitude) = 1
), pairs AS (
    -- 500 m is less than 0.005 degrees of latitude.
    FROM points JOIN valid_stops ON stop_lat BETWEEN latitude - 0.005 AND latitude + 0.005
), nearest AS (
    FROM {measured_pairs}
    WHERE distance_m < 500
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, "timestamp" ORDER BY distance_m, stop_id) = 1
)
SELECT vehicle_id, "timestamp", stop_id, stop_name, distance_m
FROM points LEFT JOIN nearest USING (vehicle_id, "timestamp")
