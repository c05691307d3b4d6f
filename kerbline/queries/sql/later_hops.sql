-- The hops that a travel-time model is tested on, with the mean of those that ended earlier.
-- uses: hops
SELECT vehicle_id, from_stop_id, to_stop_id, started_at, micros / 1e6 AS actual_seconds, (
    SELECT avg(micros) / 1e6 FROM hops WHERE started_at + to_microseconds(micros) < '2025-11-10'
) AS baseline_seconds
FROM hops
WHERE started_at >= '2025-11-10'
