-- uses: trip_stop_distances
(WITH detections AS (FROM trip_stop_distances WHERE distance_m < 20)
    SELECT 20 AS radius_m, * FROM {visit_openers})
UNION ALL
(WITH detections AS (FROM trip_stop_distances WHERE distance_m < 30)
    SELECT 30 AS radius_m, * FROM {visit_openers})
