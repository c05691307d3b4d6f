-- uses: checked_polls
SELECT run_id, ceil(place / 24)::INT AS flush_no, count(*)::INT AS polls,
    sum(len(elements))::BIGINT AS row_count, min(polled_at) AS first_polled_at,
    max(polled_at) AS ingest_ts, max(polled_at)::DATE AS ingest_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY polled_at, poll_id) AS place
    FROM checked_polls
    WHERE good AND hour(polled_at) NOT BETWEEN 1 AND 5
)
GROUP BY ALL
