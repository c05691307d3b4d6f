-- The requests whose bounds are absent or real dates, with those dates.
SELECT *,
    try_cast(regexp_extract(date_from, '^\d{4}-\d\d-\d\d$') AS DATE) AS earliest,
    try_cast(regexp_extract(date_to, '^\d{4}-\d\d-\d\d$') AS DATE) AS latest
FROM api_requests
WHERE (year(earliest) > 0 OR coalesce(date_from, '') = '')
    AND (year(latest) > 0 OR coalesce(date_to, '') = '')
