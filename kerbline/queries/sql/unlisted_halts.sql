-- uses: vehicle_tracks valid_stops
WITH RECURSIVE pairs AS (
    FROM vehicle_tracks JOIN valid_stops ON stop_lat BETWEEN latitude - 0.0005 AND latitude + 0.0005
    WHERE speed = 0
), points AS MATERIALIZED (
    SELECT *, [floor(latitude * 4096)::INT, floor(longitude * 4096)::INT] AS cell
    FROM vehicle_tracks
    ANTI JOIN (FROM {measured_pairs} WHERE distance_m < 50) USING (vehicle_id, "timestamp")
    WHERE speed = 0
), dense AS (
    SELECT cell FROM points GROUP BY cell HAVING count(*) >= 3
), touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM dense a JOIN dense b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reach(cell, reached) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT reach.cell, other FROM reach JOIN touching ON touching.cell = reached
)
SELECT halt[1] AS cell_lat, halt[2] AS cell_lon, count(DISTINCT cell) AS cells, count(*) AS points,
    count(DISTINCT vehicle_id) AS vehicles, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM points JOIN (SELECT cell, min(reached) AS halt FROM reach GROUP BY cell) USING (cell)
GROUP BY halt
