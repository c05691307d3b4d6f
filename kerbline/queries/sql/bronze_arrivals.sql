-- The arrival fact of all landed pings and the landed network.
-- uses: bronze_parse_full build_silver_dimensions
WITH vehicle_pings AS (SELECT * EXCLUDE (is_object) FROM bronze_parse_full),
stops AS (
    SELECT stop_id, stop_name, stop_lat, stop_lon FROM build_silver_dimensions
    WHERE dim_name = 'dim_stops'
), stop_times AS (
    SELECT trip_id, stop_id, stop_sequence FROM build_silver_dimensions
    WHERE dim_name = 'dim_stop_times'
)
SELECT * FROM {fact_stop_arrival}
