-- uses: bounded_requests agg_arrivals_daily
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY arrival_date, stop_id)::INT AS row_no,
    stop_id, arrival_date AS date_key, actual_arrivals, vehicles_serving, first_arrival, last_arrival,
    (epoch_us(last_arrival) - epoch_us(first_arrival)) / 60e6 / nullif(actual_arrivals - 1, 0)
        AS avg_headway_minutes
FROM bounded_requests JOIN agg_arrivals_daily USING (route_id)
WHERE endpoint = 'arrivals'
    AND arrival_date BETWEEN coalesce(earliest, arrival_date) AND coalesce(latest, arrival_date)
