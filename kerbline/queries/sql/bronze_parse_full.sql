WITH landed AS (FROM bronze_vehicles)
SELECT whole['id'] AS id, whole['route_id'] AS route_id, object ->> '$.trip_id' AS trip_id,
    "real"['latitude'] AS latitude, "real"['longitude'] AS longitude,
    try_cast(whole['speed'] AS INT) AS speed, object ->> '$.timestamp' AS ping_time,
    object IS NOT NULL AS is_object, ingest_ts, ingest_date
FROM {json_objects}
