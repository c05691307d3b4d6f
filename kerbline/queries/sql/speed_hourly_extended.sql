-- uses: fact_vehicle_speed
SELECT route_id, hour, date_key, (dayofweek(date_key) + 1)::INT AS day_of_week,
    month(date_key)::INT AS month,
    -- Whole-number arithmetic rounds halves away from zero exactly.
    try_cast(
        (sign(sum(speed)) * ((20 * abs(sum(speed)) + count(speed)) // (2 * count(speed))))::BIGINT
        * 0.1 AS DECIMAL(4, 1)) AS avg_speed,
    coalesce(isodow(date_key) > 5, false)::INT AS is_weekend,
    count(vehicle_id) AS sample_count, min(speed) AS min_speed, max(speed) AS max_speed
FROM fact_vehicle_speed
GROUP BY route_id, hour, date_key
