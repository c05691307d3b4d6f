-- uses: network_editions
WITH editions AS (FROM network_editions WHERE feed = 'stops'),
landed AS (SELECT refresh_id, unnest(elements) AS raw_json FROM editions),
listed AS (
    SELECT refresh_id, whole['stop_id'] AS stop_id, min(struct_pack(
        stop_name := object ->> '$.stop_name',
        stop_lat := "real"['stop_lat'], stop_lon := "real"['stop_lon'])) AS state
    FROM {json_objects}
    WHERE whole['stop_id'] IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT stop_id, refresh_id, polled_at, state
    FROM (SELECT stop_id, min(refresh_id) AS debut FROM listed GROUP BY ALL)
    JOIN (SELECT refresh_id, polled_at FROM editions) ON refresh_id >= debut
    LEFT JOIN listed USING (stop_id, refresh_id)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY stop_id ORDER BY refresh_id)
)
SELECT stop_id, count(state) OVER w::INT AS version, state.*, polled_at AS valid_from,
    lead(polled_at) OVER w AS valid_to,
    CASE WHEN lead(state) OVER w IS NOT NULL THEN 'changed'
        WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by
FROM changes
WINDOW w AS (PARTITION BY stop_id ORDER BY refresh_id)
QUALIFY state IS NOT NULL
