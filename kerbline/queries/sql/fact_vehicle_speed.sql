-- uses: clean_pings
SELECT id AS vehicle_id, * EXCLUDE (id, ping_time, ts, valid),
    ts AS "timestamp", hour(ts)::INT AS hour, ts::DATE AS date_key
FROM clean_pings
