-- The elements of the responses that count in complete refreshes.
WITH latest AS (
    SELECT * FROM reference_polls
    WHERE http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\[')
        AND feed IN ('stops', 'stop_times', 'trips', 'routes')
    QUALIFY row_number() OVER (PARTITION BY refresh_id, feed ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT refresh_id, feed, polled_at, json_extract(body, '$[*]')::VARCHAR[] AS elements
FROM latest
QUALIFY count(*) OVER (PARTITION BY refresh_id) = 4
