-- uses: trip_stop_distances
SELECT * FROM trip_stop_distances WHERE distance_m < 20
