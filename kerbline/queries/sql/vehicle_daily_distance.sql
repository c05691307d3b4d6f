-- uses: vehicle_tracks
SELECT vehicle_id, "timestamp"::DATE AS date_key, count(*) AS points,
    count(*) FILTER (is_jump) AS jumps, count(DISTINCT route_id) AS routes_served,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen,
    sum(if(counted, step_m, 0)) / 1000 AS distance_km,
    sum(if(counted, step_seconds, 0)) / 3600 AS service_hours
FROM (SELECT *, NOT is_jump AND step_seconds <= 300 AS counted FROM vehicle_tracks)
GROUP BY ALL
