-- uses: stop_proximity fact_stop_arrival
SELECT d.vehicle_id, d.stop_id, a.arrival_timestamp AS first_detection,
    max(detected_at) AS last_detection, count(*) AS detections, count(DISTINCT d.trip_id) AS trips,
    (epoch_us(max(detected_at)) - epoch_us(min(detected_at))) / 1e6 AS dwell_seconds,
    min(d.distance_m) AS closest_m
FROM stop_proximity d
ASOF JOIN fact_stop_arrival a
    ON d.vehicle_id = a.vehicle_id AND d.stop_id = a.stop_id AND detected_at >= arrival_timestamp
GROUP BY ALL
