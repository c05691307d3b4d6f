-- uses: agg_speed_hourly agg_arrivals_daily inferred_schedule
SELECT gold_table, route_id, count(*) AS row_count, sum(n)::BIGINT AS source_rows,
    max(n) AS largest_group
FROM (
    SELECT 'agg_speed_hourly' AS gold_table, route_id, sample_count AS n FROM agg_speed_hourly
    UNION ALL SELECT 'agg_arrivals_daily', route_id, actual_arrivals FROM agg_arrivals_daily
    UNION ALL SELECT 'inferred_schedule', route_id, sample_count FROM inferred_schedule
)
GROUP BY ALL
