-- uses: stop_proximity
WITH detections AS (FROM stop_proximity)
SELECT * FROM {visit_openers}
