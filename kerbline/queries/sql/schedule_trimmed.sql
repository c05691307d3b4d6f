-- uses: arrival_trip_sequence
WITH RECURSIVE samples AS (
    SELECT struct_pack(route_id, stop_id, is_weekend, trip_sequence) AS entry,
        minutes_of_day::HUGEINT AS x
    FROM arrival_trip_sequence
), remaining AS (
    SELECT entry, x, 0 AS rounds, count(*) OVER (PARTITION BY entry) AS at_first FROM samples
    UNION ALL
    SELECT entry, x, rounds + 1, at_first
    FROM (
        SELECT *, (n * x - s) * (n * x - s) * (n - 1) > 4 * n * (n * q - s * s) AS stray
        FROM (
            SELECT *, count(*) OVER w AS n, sum(x) OVER w AS s, sum(x * x) OVER w AS q
            FROM remaining
            WINDOW w AS (PARTITION BY entry)
        )
    )
    QUALIFY bool_or(stray) OVER (PARTITION BY entry) AND NOT stray
)
SELECT entry.*, printf('%02d:%02d', mean // 60, mean % 60) AS avg_arrival_time,
    sample_count, at_first - sample_count AS dropped, rounds, stddev_minutes
FROM (
    SELECT entry, rounds, at_first, count(*) AS sample_count, (sum(x) // count(*))::INT AS mean,
        stddev_samp(x) AS stddev_minutes
    FROM remaining
    GROUP BY entry, rounds, at_first
    QUALIFY rounds = max(rounds) OVER (PARTITION BY entry)
)
