SELECT DISTINCT *,
    coalesce(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\['), false) AS good,
    json_extract(if(good, body, NULL), '$[*]') AS elements
FROM vehicle_polls
