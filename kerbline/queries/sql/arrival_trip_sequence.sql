-- uses: fact_stop_arrival
SELECT route_id, stop_id, date_key, row_number() OVER w::INT AS trip_sequence,
    vehicle_id, arrival_timestamp,
    date_diff('minute', date_key::TIMESTAMP, arrival_timestamp)::INT AS minutes_of_day,
    (isodow(date_key) > 5)::INT AS is_weekend
FROM fact_stop_arrival
WINDOW w AS (PARTITION BY route_id, stop_id, date_key ORDER BY arrival_timestamp, vehicle_id)
