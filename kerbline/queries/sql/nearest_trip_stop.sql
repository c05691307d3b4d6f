-- uses: vehicle_tracks stop_times_dedup valid_stops
WITH pairs AS (
    SELECT * FROM vehicle_tracks JOIN stop_times_dedup USING (trip_id) JOIN valid_stops USING (stop_id)
), nearest AS (
    SELECT vehicle_id, "timestamp", stop_id, stop_sequence, distance_m,
        count(*) OVER (PARTITION BY vehicle_id, "timestamp") AS candidates
    FROM {measured_pairs}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, "timestamp" ORDER BY distance_m, stop_id) = 1
)
SELECT vehicle_id, "timestamp", trip_id, coalesce(candidates, 0)::INT AS candidates,
    stop_id, stop_sequence, distance_m / 1000 AS distance_km
FROM vehicle_tracks LEFT JOIN nearest USING (vehicle_id, "timestamp")
