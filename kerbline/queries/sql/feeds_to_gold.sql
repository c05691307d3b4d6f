-- uses: land_vehicle_polls refresh_reference_feeds
WITH bronze_vehicles AS (FROM land_vehicle_polls), bronze_reference AS (FROM refresh_reference_feeds)
SELECT stop_id, route_id, date_key AS arrival_date,
    count(*) AS actual_arrivals, count(DISTINCT vehicle_id) AS vehicles_serving,
    min(arrival_timestamp) AS first_arrival, max(arrival_timestamp) AS last_arrival
FROM {bronze_arrivals}
GROUP BY ALL
