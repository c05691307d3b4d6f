-- uses: vehicle_tracks
WITH flagged AS (
    SELECT *, lag(trip_id) OVER (PARTITION BY vehicle_id ORDER BY "timestamp")
        IS DISTINCT FROM trip_id OR step_seconds > 25 * 60 AS starts
    FROM vehicle_tracks
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY vehicle_id ORDER BY "timestamp")::INT AS run_no
    FROM flagged
)
SELECT vehicle_id, run_no, trip_id, first(route_id ORDER BY "timestamp") AS route_id,
    min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS points,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM numbered
GROUP BY vehicle_id, run_no, trip_id
