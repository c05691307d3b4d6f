-- uses: bronze_parse_full
WITH vehicle_pings AS (SELECT * EXCLUDE (is_object) FROM bronze_parse_full)
SELECT * FROM {fact_vehicle_speed}
