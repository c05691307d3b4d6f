-- uses: fact_stop_arrival
SELECT *, median(arrivals) OVER (PARTITION BY route_id, is_weekend)::DOUBLE AS usual_arrivals,
    4 * abs(arrivals - usual_arrivals) > usual_arrivals AS is_outlier
FROM (
    SELECT route_id, date_key, (isodow(date_key) > 5)::INT AS is_weekend, count(*) AS arrivals,
        min(arrival_timestamp) AS first_arrival
    FROM fact_stop_arrival
    WHERE route_id IS NOT NULL
    GROUP BY ALL
)
