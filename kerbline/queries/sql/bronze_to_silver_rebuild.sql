-- uses: stream_bronze_to_silver bronze_arrivals
SELECT route_id, date_key, count(is_ping) AS speed_rows,
    count(DISTINCT vehicle_id) FILTER (is_ping) AS vehicles, sum(speed)::BIGINT AS speed_sum,
    count(stop_id) AS arrivals, count(DISTINCT stop_id) AS stops_reached,
    min(arrival_timestamp) AS first_arrival, max(arrival_timestamp) AS last_arrival
FROM (SELECT *, true AS is_ping FROM stream_bronze_to_silver UNION ALL BY NAME FROM bronze_arrivals)
GROUP BY ALL
