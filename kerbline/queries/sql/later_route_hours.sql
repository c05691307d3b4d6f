-- The route-hours that a speed forecast is tested on, with the mean of the earlier ones.
-- uses: route_hours
SELECT route_id, date_key, hour, avg_speed AS actual_speed,
    (SELECT avg(avg_speed) FROM route_hours WHERE date_key < '2025-11-10') AS baseline_speed
FROM route_hours
WHERE date_key >= '2025-11-10'
