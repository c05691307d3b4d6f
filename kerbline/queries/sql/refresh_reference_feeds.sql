-- uses: network_editions
SELECT feed, generate_subscripts(elements, 1)::INT AS "position", refresh_id,
    coalesce(unnest(elements), 'null') AS raw_json, polled_at AS ingest_ts,
    polled_at::DATE AS ingest_date
FROM network_editions
WHERE refresh_id = (SELECT max(refresh_id) FROM network_editions)
