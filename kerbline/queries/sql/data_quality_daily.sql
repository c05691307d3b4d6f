-- uses: fact_vehicle_speed fact_stop_arrival
SELECT date_key, count(*) AS pings, count(DISTINCT vehicle_id) AS unique_vehicles,
    (SELECT count(DISTINCT stop_id) FROM fact_stop_arrival WHERE date_key = f.date_key)
        AS stops_monitored,
    (SELECT count(*) FROM fact_stop_arrival WHERE date_key = f.date_key) AS arrivals,
    (SELECT count(*) FROM fact_stop_arrival WHERE date_key = f.date_key)
        / nullif(count(DISTINCT vehicle_id), 0) AS arrivals_per_vehicle
FROM fact_vehicle_speed f
WHERE date_key IS NOT NULL
GROUP BY date_key
