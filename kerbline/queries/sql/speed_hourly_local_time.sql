-- uses: agg_speed_hourly
SELECT route_id, hour_start_utc, wall::DATE AS local_date, hour(wall)::INT AS local_hour,
    date_diff('minute', hour_start_utc, wall)::INT AS utc_offset_minutes,
    (isodow(wall) > 5)::INT AS is_weekend, avg_speed, sample_count
FROM (
    SELECT *, date_key + to_hours(hour) AS hour_start_utc,
        timezone('Europe/Bucharest', timezone('UTC', hour_start_utc)) AS wall
    FROM agg_speed_hourly
    WHERE date_key IS NOT NULL
)
