-- uses: clean_pings
SELECT * EXCLUDE (ts, valid) FROM clean_pings
