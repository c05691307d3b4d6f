-- uses: arrival_trip_sequence
WITH samples AS (FROM arrival_trip_sequence)
SELECT * REPLACE (round(stddev_minutes + 1e-9, 1) AS stddev_minutes) FROM {timetable_entries}
