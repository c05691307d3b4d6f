-- uses: fact_vehicle_speed_validated
SELECT route_id, date_key, hour, avg(speed) AS avg_speed, avg((speed = 0)::INT) AS standstill_share
FROM fact_vehicle_speed_validated
WHERE route_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
