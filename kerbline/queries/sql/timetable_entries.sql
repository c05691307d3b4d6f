-- The timetable that a table named samples gives, with the deviation unrounded.
SELECT route_id, stop_id, stop_name, trip_sequence, is_weekend,
    printf('%02d:%02d', mean // 60, mean % 60) AS avg_arrival_time, sample_count, stddev_minutes
FROM (
    SELECT route_id, stop_id, trip_sequence, is_weekend, count(*) AS sample_count,
        (sum(minutes_of_day) // count(*))::INT AS mean, stddev_samp(minutes_of_day) AS stddev_minutes
    FROM samples
    GROUP BY ALL
) JOIN stops USING (stop_id)
