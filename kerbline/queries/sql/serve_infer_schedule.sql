-- uses: inferred_schedule
SELECT request_id, stop_name, list(avg_arrival_time ORDER BY trip_sequence, avg_arrival_time) AS times
FROM api_requests r
JOIN inferred_schedule s ON s.route_id = r.route_id AND s.is_weekend = r.is_weekend::INT
WHERE endpoint = 'infer_schedule'
GROUP BY ALL
