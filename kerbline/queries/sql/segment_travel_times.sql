-- uses: hops
SELECT from_stop_id, to_stop_id, count(*) AS hops, avg(micros) / 1e6 AS avg_seconds,
    list(micros ORDER BY micros)[ceil(count(*) / 2)::INT] / 1e6 AS median_seconds,
    list(micros ORDER BY micros)[ceil(9 * count(*) / 10)::INT] / 1e6 AS p90_seconds
FROM hops
GROUP BY ALL
