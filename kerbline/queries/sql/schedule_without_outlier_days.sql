-- uses: arrival_trip_sequence outlier_service_days
WITH samples AS (
    FROM arrival_trip_sequence
    SEMI JOIN (FROM outlier_service_days WHERE NOT is_outlier) USING (route_id, date_key)
)
SELECT * REPLACE (round(stddev_minutes + 1e-9, 1) AS stddev_minutes) FROM {timetable_entries}
