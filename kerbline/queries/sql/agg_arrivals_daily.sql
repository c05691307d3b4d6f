-- uses: fact_stop_arrival
SELECT stop_id, route_id, date_key AS arrival_date,
    count(*) AS actual_arrivals, count(DISTINCT vehicle_id) AS vehicles_serving,
    min(arrival_timestamp) AS first_arrival, max(arrival_timestamp) AS last_arrival
FROM fact_stop_arrival
GROUP BY ALL
