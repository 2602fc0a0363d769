-- Each request with its attempt number, and its elements if it got a JSON array.
SELECT
    *,
    row_number() OVER (PARTITION BY resource_id, page_offset ORDER BY request_id) AS attempt,
    if(http_status < 400 AND json_type(body) = 'ARRAY', json_array_length(body)::BIGINT, NULL)
        AS elements
FROM (SELECT *, TRY_CAST(response_body AS JSON) AS body FROM api_pages)
