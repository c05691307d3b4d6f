-- uses: stop_times_dedup trip_runs stop_proximity
SELECT *, runs_detected / nullif(runs, 0) AS coverage
FROM (
    SELECT c.trip_id, c.stop_id, c.stop_sequence, count(r.run_no) AS runs,
        count(*) FILTER (EXISTS (
            FROM stop_proximity d
            WHERE d.vehicle_id = r.vehicle_id AND d.trip_id = c.trip_id AND d.stop_id = c.stop_id
                AND d.detected_at BETWEEN r.started_at AND r.ended_at
        )) AS runs_detected
    FROM stop_times_dedup c LEFT JOIN trip_runs r ON r.trip_id = c.trip_id
    GROUP BY c.trip_id, c.stop_id, c.stop_sequence
)
