-- uses: trip_runs
SELECT route_id, started_at::DATE AS date_key, count(*) AS runs,
    count(DISTINCT vehicle_id) AS vehicles, max(under_way) AS peak_vehicles,
    first(started_at ORDER BY under_way DESC, started_at) AS peak_at
FROM (
    SELECT a.route_id, a.vehicle_id, a.started_at, count(*) AS under_way
    FROM trip_runs a
    JOIN trip_runs b ON a.route_id = b.route_id AND a.started_at BETWEEN b.started_at AND b.ended_at
    GROUP BY ALL
)
GROUP BY ALL
