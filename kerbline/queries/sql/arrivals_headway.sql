-- uses: headways
SELECT route_id, stop_id, date_key, count(*) AS arrivals, avg(headway) AS avg_headway_minutes,
    min(headway) AS min_headway_minutes, max(headway) AS max_headway_minutes,
    stddev_samp(headway) AS stddev_headway_minutes,
    sum(headway ** 2) / nullif(2 * sum(headway), 0) AS expected_wait_minutes
FROM headways
GROUP BY ALL
