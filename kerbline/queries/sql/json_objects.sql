-- The rows of a table named landed with their object, and its whole and real numbers by key.
SELECT *,
    if(json_valid(raw_json) AND regexp_matches(raw_json, '^\s*[{]'), raw_json, NULL) AS object,
    map_entries(object::JSON::MAP(VARCHAR, JSON)) AS entries,
    map_from_entries([
        (e.key, try_cast(e.value::VARCHAR AS BIGINT)) FOR e IN entries IF json_type(e.value) LIKE '%INT'
    ]) AS whole,
    map_from_entries([
        (e.key, try_cast(e.value::VARCHAR AS DOUBLE)) FOR e IN entries
        IF isfinite(try_cast(e.value::VARCHAR AS DOUBLE))
    ]) AS "real"
FROM landed
