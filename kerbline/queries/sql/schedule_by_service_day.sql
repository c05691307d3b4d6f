-- uses: fact_stop_arrival
WITH samples AS (
    SELECT route_id, stop_id, date_key - (hour < 3)::INT AS service_day,
        (isodow(service_day) > 5)::INT AS is_weekend,
        60 * hour + minute(arrival_timestamp) + 1440 * (hour < 3)::INT AS minutes_of_day,
        row_number() OVER (
            PARTITION BY route_id, stop_id, service_day ORDER BY arrival_timestamp
        )::INT AS trip_sequence
    FROM fact_stop_arrival
)
SELECT * FROM {timetable_entries}
