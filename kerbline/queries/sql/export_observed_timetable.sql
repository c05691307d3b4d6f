-- uses: trip_runs stop_proximity
WITH seen AS (
    SELECT DISTINCT vehicle_id || '-' || run_no AS journey_id, trips.route_id,
        started_at::DATE AS service_date, detected_at, stop_sequence, stop_id
    FROM trip_runs JOIN stop_proximity USING (vehicle_id, trip_id) JOIN trips USING (trip_id)
    WHERE detected_at BETWEEN started_at AND ended_at
        AND trips.route_id IN (SELECT route_id FROM routes)
), flagged AS (
    SELECT *, lag(stop_id) OVER w IS DISTINCT FROM stop_id AS opens, row_number() OVER w AS place,
        (epoch_us(detected_at) - epoch_us(service_date::TIMESTAMP)) // 1000000 AS second
    FROM seen
    WINDOW w AS (PARTITION BY journey_id ORDER BY detected_at, stop_sequence, stop_id)
), calls AS (
    SELECT journey_id, route_id, service_date, call_no, stop_id, min(second) AS a, max(second) AS d
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY journey_id ORDER BY place)::INT AS call_no
        FROM flagged
    )
    GROUP BY ALL
)
SELECT journey_id, route_id, service_date, call_no AS stop_sequence, stop_id,
    printf('%02d:%02d:%02d', a // 3600, a // 60 % 60, a % 60) AS arrival_time,
    printf('%02d:%02d:%02d', d // 3600, d // 60 % 60, d % 60) AS departure_time
FROM calls
QUALIFY count(*) OVER (PARTITION BY journey_id) > 1
