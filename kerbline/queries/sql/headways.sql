-- uses: fact_stop_arrival
SELECT *, (epoch_us(arrival_timestamp) - epoch_us(lag(arrival_timestamp) OVER w)) / 60e6 AS headway
FROM fact_stop_arrival
WINDOW w AS (PARTITION BY route_id, stop_id, date_key ORDER BY arrival_timestamp)
