-- uses: fact_stop_arrival segment_travel_times
WITH RECURSIVE best(stop_id, hub_stop_id, micros, links) USING KEY (stop_id) AS (
    (SELECT stop_id, stop_id, 0::BIGINT, 0 FROM fact_stop_arrival
        GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 1)
    UNION ALL
    SELECT to_stop_id, b.hub_stop_id, min(b.micros + round(median_seconds * 1e6)::BIGINT) AS cost,
        b.links + 1
    FROM best b
    JOIN segment_travel_times ON from_stop_id = b.stop_id
    LEFT JOIN recurring.best known ON known.stop_id = to_stop_id
    GROUP BY to_stop_id, b.hub_stop_id, b.links, known.micros
    HAVING known.micros IS NULL OR cost < known.micros
)
SELECT stop_id, hub_stop_id, micros / 1e6 AS seconds, links FROM best
