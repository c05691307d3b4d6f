-- uses: clean_pings
SELECT floor(latitude * 256)::INT AS cell_lat, floor(longitude * 256)::INT AS cell_lon,
    hour(ts)::INT AS hour, count(*) AS readings, count(DISTINCT id) AS vehicles,
    count(DISTINCT route_id) AS routes_seen, avg(speed) AS avg_speed,
    avg(speed) FILTER (speed > 0) AS moving_speed, avg((speed = 0)::INT) AS standstill_share
FROM clean_pings
WHERE valid AND id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 120
GROUP BY ALL
