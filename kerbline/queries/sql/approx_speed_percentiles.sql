-- uses: fact_vehicle_speed_validated
SELECT route_id, hour, readings,
    speeds[ceil(15 * readings / 100)::INT] AS p15_speed,
    speeds[ceil(50 * readings / 100)::INT] AS p50_speed,
    speeds[ceil(85 * readings / 100)::INT] AS p85_speed
FROM (
    SELECT route_id, hour, count(*) AS readings, list(speed ORDER BY speed) AS speeds
    FROM fact_vehicle_speed_validated
    WHERE speed > 0 AND route_id IS NOT NULL
    GROUP BY ALL
)
