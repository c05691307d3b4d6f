-- uses: checked_polls
SELECT *, (
    SELECT count(*) FROM checked_polls p
    WHERE p.run_id = gaps.run_id AND polled_at > gap_start AND polled_at < gap_end
) AS failed_polls
FROM (
    SELECT run_id, lag(polled_at) OVER (PARTITION BY run_id ORDER BY polled_at) AS gap_start,
        polled_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM checked_polls
    WHERE good
) gaps
WHERE gap_seconds > 60
