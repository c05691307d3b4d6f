-- uses: timed_pings speed_hourly_extended
WITH first_loads AS (
    SELECT * EXCLUDE (ingest_ts, ingest_date),
        min(1 + (ingest_date > DATE '2025-10-26')::INT + (ingest_date > DATE '2025-11-03')::INT) AS n
    FROM timed_pings
    WHERE trip_id IS NOT NULL
    GROUP BY ALL
)
SELECT h.route_id, date_key, h.hour, avg_speed, min_speed, max_speed, sample_count,
    min(n) AS first_load, max(n) AS last_load
FROM speed_hourly_extended h
JOIN first_loads p ON h.route_id IS NOT DISTINCT FROM p.route_id
    AND date_key IS NOT DISTINCT FROM ts::DATE AND h.hour IS NOT DISTINCT FROM hour(ts)
GROUP BY ALL
