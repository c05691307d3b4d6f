-- uses: fact_stop_arrival
SELECT vehicle_id, trip_id, stop_id, arrival_timestamp, leader_id, micros / 1e6 AS headway_seconds,
    avg(micros) OVER day / 1e6 AS mean_headway_seconds
FROM (
    SELECT *, lag(vehicle_id) OVER w AS leader_id,
        epoch_us(arrival_timestamp) - epoch_us(lag(arrival_timestamp) OVER w) AS micros
    FROM fact_stop_arrival
    WINDOW w AS (PARTITION BY trip_id, stop_id, date_key ORDER BY arrival_timestamp, vehicle_id)
)
WINDOW day AS (PARTITION BY trip_id, stop_id, date_key)
QUALIFY leader_id <> vehicle_id AND count(*) OVER day >= 3
    AND 4 * micros * count(micros) OVER day < sum(micros) OVER day
