-- uses: fact_stop_arrival stop_times_dedup
WITH rides AS (
    SELECT vehicle_id, trip_id, stop_id AS from_stop_id, lead(stop_id) OVER w AS to_stop_id,
        arrival_timestamp AS started_at,
        epoch_us(lead(arrival_timestamp) OVER w) - epoch_us(arrival_timestamp) AS micros
    FROM fact_stop_arrival
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY arrival_timestamp, stop_sequence, stop_id)
    QUALIFY lead(trip_id) OVER w = trip_id AND micros > 0 AND micros <= 25 * 60e6
), neighbours AS (
    SELECT trip_id, stop_id AS from_stop_id,
        lead(stop_id) OVER (PARTITION BY trip_id ORDER BY stop_sequence, stop_id) AS to_stop_id
    FROM stop_times_dedup
)
SELECT * FROM rides NATURAL JOIN neighbours
