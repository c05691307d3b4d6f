-- uses: speed_hourly_extended
SELECT * EXCLUDE (min_speed, max_speed) FROM speed_hourly_extended
