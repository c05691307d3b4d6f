-- uses: clean_pings
SELECT * EXCLUDE (ts, valid), hour(ts)::INT AS hour
FROM clean_pings
WHERE hour(ts) NOT BETWEEN 1 AND 5
