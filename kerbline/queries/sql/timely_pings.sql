-- uses: timed_pings
SELECT * FROM timed_pings WHERE ts <= ingest_ts AND ts > ingest_ts - INTERVAL 30 MINUTE
