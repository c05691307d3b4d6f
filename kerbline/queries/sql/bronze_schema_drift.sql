WITH landed AS (FROM bronze_vehicles),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY ingest_date) AS that_day
    FROM {json_objects}
    WHERE object IS NOT NULL
), fields AS (
    SELECT ingest_date, that_day, e.key AS field, count(*) AS row_count,
        CASE coalesce(json_type(e.value), 'NULL')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM (SELECT ingest_date, that_day, unnest(entries) AS e FROM objects)
    GROUP BY ALL
)
SELECT ingest_date, field, json_type, row_count, row_count / that_day AS share,
    field IN ('id', 'route_id', 'trip_id', 'latitude', 'longitude', 'speed', 'timestamp')
        AS is_declared,
    ingest_date = min(ingest_date) OVER (PARTITION BY field, json_type)
        AND ingest_date > (SELECT min(ingest_date) FROM objects) AS is_new
FROM fields
