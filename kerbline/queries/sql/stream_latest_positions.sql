-- uses: timed_pings
SELECT id AS vehicle_id, ts AS "timestamp", route_id, trip_id, latitude, longitude, speed,
    trip_id IS NOT NULL AS in_service
FROM timed_pings
WHERE id IS NOT NULL AND valid AND ts <= ingest_ts
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ts DESC, trip_id, latitude, longitude, speed, route_id) = 1
