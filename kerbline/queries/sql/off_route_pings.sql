-- uses: vehicle_tracks valid_stops
WITH legs AS (
    SELECT trip_id, stop_lat, stop_lon,
        lag(stop_lat, 1, stop_lat) OVER w AS other_lat, lag(stop_lon, 1, stop_lon) OVER w AS other_lon
    FROM (SELECT DISTINCT * FROM stop_times) JOIN valid_stops USING (stop_id)
    WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence, stop_id)
), flat AS (
    SELECT vehicle_id, "timestamp", route_id, trip_id,
        6371000 * radians(stop_lon - longitude) * cos(radians(latitude)) AS x1,
        6371000 * radians(stop_lat - latitude) AS y1,
        6371000 * radians(other_lon - longitude) * cos(radians(latitude)) AS x2,
        6371000 * radians(other_lat - latitude) AS y2
    FROM vehicle_tracks JOIN legs USING (trip_id)
)
SELECT vehicle_id, "timestamp", route_id, trip_id, min(CASE
    WHEN x1 * (x2 - x1) + y1 * (y2 - y1) >= 0 THEN sqrt(x1 ** 2 + y1 ** 2)
    WHEN x2 * (x1 - x2) + y2 * (y1 - y2) >= 0 THEN sqrt(x2 ** 2 + y2 ** 2)
    ELSE abs(x1 * (y2 - y1) - y1 * (x2 - x1)) / sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)
    END) AS offset_m
FROM flat
GROUP BY ALL
HAVING offset_m > 100
