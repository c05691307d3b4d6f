WITH landed AS (FROM bronze_reference WHERE feed IN ('stops', 'trips', 'stop_times')),
objects AS (
    SELECT feed, entries, count(*) OVER (PARTITION BY feed) AS row_count
    FROM {json_objects}
    WHERE object IS NOT NULL
), cells AS (
    SELECT feed, row_count, e.key AS field, e.value ->> '$' AS text,
        CASE WHEN json_type(e.value) LIKE '%INT' AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN json_type(e.value) LIKE '%INT' THEN 'double'
            WHEN json_type(e.value) = 'VARCHAR' THEN 'string'
            WHEN text IS NOT NULL THEN lower(json_type(e.value)) END AS kind
    FROM (SELECT *, unnest(entries) AS e FROM objects)
), typed AS (
    SELECT *,
        CASE WHEN min(kind) OVER w = max(kind) OVER w THEN max(kind) OVER w
            WHEN bool_and(kind IN ('bigint', 'double')) OVER w THEN 'double'
            ELSE 'string' END AS data_type
    FROM cells
    WINDOW w AS (PARTITION BY feed, field)
)
SELECT 'dim_' || feed AS dim_name, field, data_type, row_count, count(text) AS filled,
    count(DISTINCT if(data_type = 'double', (text::DOUBLE + 0)::VARCHAR, text)) AS distinct_values
FROM typed
GROUP BY ALL
