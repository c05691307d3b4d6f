-- uses: fact_vehicle_speed_validated fact_stop_arrival
WITH months AS (
    SELECT route_id, month_start, readings, avg_speed, coalesce(n, 0) AS arrivals,
        coalesce(days, 0) AS service_days, n / days AS arrivals_per_day
    FROM (
        SELECT route_id, date_trunc('month', date_key)::DATE AS month_start,
            count(*) AS readings, avg(speed) AS avg_speed
        FROM fact_vehicle_speed_validated WHERE route_id IS NOT NULL GROUP BY ALL
    ) LEFT JOIN (
        SELECT route_id, date_trunc('month', date_key)::DATE AS month_start,
            count(*) AS n, count(DISTINCT date_key) AS days
        FROM fact_stop_arrival GROUP BY ALL
    ) USING (route_id, month_start)
)
SELECT m.*, m.avg_speed / nullif(p.avg_speed, 0) AS speed_ratio,
    m.arrivals_per_day / p.arrivals_per_day AS service_ratio
FROM months m
LEFT JOIN months p ON p.route_id = m.route_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
