-- uses: timely_pings
WITH vehicle_pings AS (SELECT * EXCLUDE (ts, valid) FROM timely_pings)
SELECT * EXCLUDE (prev_arrival) FROM {fact_stop_arrival}
