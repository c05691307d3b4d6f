-- uses: timed_pings
SELECT DISTINCT * EXCLUDE (ingest_ts, ingest_date) FROM timed_pings WHERE trip_id IS NOT NULL
