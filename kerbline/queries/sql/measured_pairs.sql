-- The rows of a table named pairs, with the great-circle metres from position to stop.
SELECT * EXCLUDE (a), 2 * 6371000 * atan2(sqrt(a), sqrt(greatest(1 - a, 0))) AS distance_m
FROM (
    SELECT *, sin(radians(stop_lat - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(stop_lat))
            * sin(radians(stop_lon - longitude) / 2) ** 2 AS a
    FROM pairs
)
