-- Every ping with its time, null if unreadable, and whether its position is valid.
SELECT *,
    CASE WHEN regexp_full_match(
            ping_time, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
        AND ping_time NOT LIKE '0000%'
        THEN try_cast(rtrim(ping_time, 'Z') AS TIMESTAMP) END AS ts,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180
        AND NOT (latitude = 0 AND longitude = 0), false) AS valid
FROM vehicle_pings
