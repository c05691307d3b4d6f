-- uses: arrival_trip_sequence inferred_schedule
SELECT vehicle_id, route_id, stop_id, arrival_timestamp, avg_arrival_time AS scheduled_time,
    minutes_of_day - 60 * avg_arrival_time[1:2]::INT - avg_arrival_time[4:5]::INT AS deviation_minutes
FROM arrival_trip_sequence JOIN inferred_schedule USING (route_id, stop_id, is_weekend)
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, stop_id, arrival_timestamp
    ORDER BY abs(deviation_minutes), scheduled_time) = 1
