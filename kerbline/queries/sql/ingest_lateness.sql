-- uses: timed_pings
SELECT ingest_date, count(*) AS row_count, count(*) FILTER (is_new) AS new_reports,
    count(*) FILTER (NOT is_new) AS repeats,
    count(*) FILTER (is_new AND ts IS NULL) AS unreadable,
    count(*) FILTER (is_new AND delay < 0) AS early,
    count(*) FILTER (is_new AND delay >= 1800) AS late,
    count(*) FILTER (is_new AND ts::DATE <> ingest_date) AS other_date,
    median(delay) FILTER (is_new) AS median_delay_seconds
FROM (
    SELECT *, (epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 AS delay,
        row_number() OVER (
            PARTITION BY id, route_id, trip_id, latitude, longitude, speed, ping_time
            ORDER BY ingest_ts, ingest_date) = 1 AS is_new
    FROM timed_pings
)
GROUP BY ALL
