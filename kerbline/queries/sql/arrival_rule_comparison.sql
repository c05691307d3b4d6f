-- uses: arrivals_by_radius position_change_dedup
WITH vehicle_pings AS (
    SELECT *, NULL AS ingest_ts, NULL AS ingest_date FROM position_change_dedup
)
SELECT radius_m, thinned, route_id, date_key, count(*) AS arrivals,
    count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT stop_id) AS stops_reached
FROM (
    SELECT false AS thinned, * FROM arrivals_by_radius
    UNION ALL
    SELECT true, * FROM {arrivals_by_radius}
)
GROUP BY ALL
