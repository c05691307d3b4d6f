-- uses: fact_stop_arrival
SELECT CASE grouping(route_type, a.route_id, direction_id)
        WHEN 0 THEN 'direction' WHEN 1 THEN 'route' WHEN 3 THEN 'type' ELSE 'network' END AS level,
    route_type, a.route_id, direction_id, route_short_name, count(*) AS arrivals,
    count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT stop_id) AS stops_reached,
    count(DISTINCT date_key) AS service_days
FROM fact_stop_arrival a
LEFT JOIN routes r ON r.route_id = a.route_id
LEFT JOIN trips t ON t.trip_id = a.trip_id
GROUP BY ROLLUP (route_type, (a.route_id, route_short_name), direction_id)
HAVING count(*) > 0
