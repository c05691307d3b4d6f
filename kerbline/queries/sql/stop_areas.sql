-- uses: valid_stops fact_stop_arrival
WITH RECURSIVE pairs AS (
    SELECT a.stop_id AS other_id, a.stop_lat AS latitude, a.stop_lon AS longitude, b.*
    FROM valid_stops a JOIN valid_stops b ON b.stop_lat BETWEEN a.stop_lat - 0.001 AND a.stop_lat + 0.001
), links AS MATERIALIZED (
    SELECT stop_id, other_id FROM {measured_pairs} WHERE distance_m < 100
), reach(stop_id, reached) AS (
    SELECT stop_id, stop_id FROM stops
    UNION
    SELECT reach.stop_id, other_id FROM reach JOIN links ON links.stop_id = reached
), members AS (
    SELECT stop_id, min(reached) AS area_id FROM reach GROUP BY ALL
), areas AS (
    SELECT area_id, count(DISTINCT stop_id) AS area_stops, count(vehicle_id) AS area_arrivals,
        count(DISTINCT route_id) AS area_routes
    FROM members LEFT JOIN fact_stop_arrival USING (stop_id)
    GROUP BY ALL
)
SELECT stop_id, area_id, area_stops, count(vehicle_id) AS stop_arrivals, area_arrivals, area_routes
FROM members JOIN areas USING (area_id) LEFT JOIN fact_stop_arrival USING (stop_id)
GROUP BY ALL
