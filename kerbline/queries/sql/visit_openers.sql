-- The rows of a table named detections that begin a visit, as arrivals.
SELECT * EXCLUDE (detected_at, distance_m),
    detected_at AS arrival_timestamp, hour(detected_at)::INT AS hour,
    detected_at::DATE AS date_key, distance_m,
    lag(detected_at) OVER (
        PARTITION BY vehicle_id, stop_id
        ORDER BY detected_at, trip_id, distance_m, route_id, stop_name
    ) AS prev_arrival
FROM detections
QUALIFY coalesce(epoch_us(detected_at) - epoch_us(prev_arrival) > 25 * 60e6, true)
