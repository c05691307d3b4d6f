-- uses: timely_pings
SELECT id AS vehicle_id, ts AS last_seen, ts + INTERVAL 5 MINUTE AS alert_at, trip_id
FROM (SELECT id, ts, min(trip_id) AS trip_id FROM timely_pings WHERE id IS NOT NULL GROUP BY ALL)
QUALIFY trip_id IS NOT NULL AND coalesce(lead(ts) OVER (PARTITION BY id ORDER BY ts) > alert_at, true)
