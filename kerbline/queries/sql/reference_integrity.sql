-- uses: valid_stops
SELECT finding, "value", count(*) AS row_count
FROM (
    SELECT 'ping_unknown_route' AS finding, route_id::VARCHAR AS "value"
    FROM vehicle_pings ANTI JOIN routes USING (route_id)
    UNION ALL
    SELECT 'ping_unknown_trip', trip_id FROM vehicle_pings ANTI JOIN trips USING (trip_id)
    UNION ALL
    SELECT 'ping_trip_without_stops', trip_id FROM vehicle_pings ANTI JOIN stop_times USING (trip_id)
    UNION ALL
    SELECT 'ping_route_mismatch', trip_id
    FROM vehicle_pings p JOIN trips t USING (trip_id) WHERE p.route_id <> t.route_id
    UNION ALL
    SELECT 'call_unknown_stop', stop_id::VARCHAR FROM stop_times ANTI JOIN stops USING (stop_id)
    UNION ALL
    SELECT 'call_unknown_trip', trip_id FROM stop_times ANTI JOIN trips USING (trip_id)
    UNION ALL
    SELECT 'trip_unknown_route', route_id::VARCHAR FROM trips ANTI JOIN routes USING (route_id)
    UNION ALL
    SELECT 'stop_bad_position', stop_id::VARCHAR FROM stops ANTI JOIN valid_stops USING (stop_id)
    UNION ALL
    SELECT 'stop_unused', stop_id::VARCHAR FROM stops ANTI JOIN stop_times USING (stop_id)
)
WHERE "value" IS NOT NULL
GROUP BY ALL
