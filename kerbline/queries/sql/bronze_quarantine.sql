WITH landed AS (FROM bronze_vehicles),
vehicle_pings AS (
    SELECT *, "real"['latitude'] AS latitude, "real"['longitude'] AS longitude,
        object ->> '$.timestamp' AS ping_time
    FROM {json_objects}
)
SELECT raw_json, ingest_ts, ingest_date,
    CASE WHEN object IS NULL THEN 'not_object' WHEN whole['id'] IS NULL THEN 'no_vehicle'
        WHEN ts IS NULL THEN 'bad_time' WHEN ts > ingest_ts THEN 'future_time'
        WHEN NOT valid THEN 'bad_position' END AS reason
FROM {timed_pings}
WHERE reason IS NOT NULL
