-- uses: inferred_schedule
SELECT *, coalesce(stddev_minutes <= 10, false) AS reliable,
    avg(reliable::INT) OVER (PARTITION BY route_id, is_weekend) AS reliable_share
FROM inferred_schedule
