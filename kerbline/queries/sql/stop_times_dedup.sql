SELECT trip_id, stop_id, min(stop_sequence) AS stop_sequence, count(*) AS listings
FROM stop_times
GROUP BY ALL
