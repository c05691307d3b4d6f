-- uses: checked_polls
SELECT poll_id, "position"::INT AS "position", coalesce(element::VARCHAR, 'null') AS raw_json,
    if(json_type(element, '$.id') LIKE '%INT', try_cast(element ->> '$.id' AS BIGINT), NULL)
        AS vehicle_id,
    polled_at AS ingest_ts, polled_at::DATE AS ingest_date
FROM (
    SELECT poll_id, polled_at, unnest(elements) AS element,
        generate_subscripts(elements, 1) AS "position"
    FROM checked_polls
)
