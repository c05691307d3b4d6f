-- uses: fact_vehicle_speed_validated
SELECT * EXCLUDE (route_speed), avg_speed / nullif(route_speed, 0) AS speed_index,
    row_number() OVER (PARTITION BY route_id, is_weekend ORDER BY avg_speed, hour)::INT AS slow_rank
FROM (
    SELECT route_id, (isodow(date_key) > 5)::INT AS is_weekend, hour, count(*) AS readings,
        count(DISTINCT date_key) AS days, sum(speed) / count(*) AS avg_speed,
        avg((speed = 0)::INT) AS standstill_share
    FROM fact_vehicle_speed_validated
    GROUP BY ALL
) JOIN (
    SELECT route_id, avg(speed) AS route_speed FROM fact_vehicle_speed_validated GROUP BY ALL
) USING (route_id)
