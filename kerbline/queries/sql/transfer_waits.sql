-- uses: fact_stop_arrival
WITH arrivals AS (
    SELECT *, count(*) OVER (PARTITION BY stop_id, route_id) AS from_arrivals FROM fact_stop_arrival
), waits AS (
    SELECT a.stop_id, a.route_id AS from_route_id, b.route_id AS to_route_id, a.from_arrivals,
        a.vehicle_id, a.arrival_timestamp,
        min(epoch_us(b.arrival_timestamp) - epoch_us(a.arrival_timestamp)) / 1e6 AS wait
    FROM arrivals a
    JOIN arrivals b ON a.stop_id = b.stop_id AND a.route_id <> b.route_id
        AND b.arrival_timestamp > a.arrival_timestamp
        AND b.arrival_timestamp <= a.arrival_timestamp + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT stop_id, from_route_id, to_route_id, from_arrivals, count(*) AS connections,
    avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
