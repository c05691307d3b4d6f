-- uses: bounded_requests speed_hourly_extended
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY date_key NULLS FIRST, hour)::INT AS row_no,
    hour, date_key, avg_speed, min_speed, max_speed, sample_count AS reading_count
FROM bounded_requests JOIN speed_hourly_extended USING (route_id)
WHERE endpoint = 'speed'
    AND (earliest IS NULL OR date_key >= earliest) AND (latest IS NULL OR date_key <= latest)
