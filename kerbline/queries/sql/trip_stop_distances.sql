-- Every usable clean ping measured against every stop of its trip.
-- uses: clean_pings stop_times_dedup valid_stops
WITH pairs AS (
    SELECT * FROM clean_pings JOIN stop_times_dedup USING (trip_id) JOIN valid_stops USING (stop_id)
    WHERE id IS NOT NULL AND ts IS NOT NULL AND valid
)
SELECT id AS vehicle_id, route_id, trip_id, stop_id, stop_name, stop_sequence,
    ts AS detected_at, distance_m
FROM {measured_pairs}
