WITH landed AS (FROM bronze_reference),
objects AS (FROM {json_objects} WHERE object IS NOT NULL)
SELECT 'dim_stops' AS dim_name, whole['stop_id'] AS stop_id, object ->> '$.stop_name' AS stop_name,
    "real"['stop_lat'] AS stop_lat, "real"['stop_lon'] AS stop_lon
FROM objects WHERE feed = 'stops'
UNION ALL BY NAME
SELECT 'dim_trips' AS dim_name, object ->> '$.trip_id' AS trip_id, whole['route_id'] AS route_id,
    try_cast(whole['direction_id'] AS INT) AS direction_id,
    object ->> '$.trip_headsign' AS trip_headsign
FROM objects WHERE feed = 'trips'
UNION ALL BY NAME
SELECT 'dim_stop_times' AS dim_name, object ->> '$.trip_id' AS trip_id, whole['stop_id'] AS stop_id,
    try_cast(whole['stop_sequence'] AS INT) AS stop_sequence
FROM objects WHERE feed = 'stop_times'
