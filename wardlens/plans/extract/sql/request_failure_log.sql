-- Walks every resource attempt by attempt.
-- uses: measured_requests
WITH RECURSIVE walk AS (
    SELECT DISTINCT resource_id, 0::BIGINT AS page_offset, 1::BIGINT AS attempt FROM api_pages
    UNION ALL
    SELECT resource_id,
        page_offset + CASE WHEN http_status < 400 THEN 500 ELSE 0 END,
        CASE WHEN http_status < 400 THEN 1 ELSE attempt + 1 END
    FROM walk JOIN measured_requests USING (resource_id, page_offset, attempt)
    WHERE CASE WHEN http_status < 400 THEN elements >= 500 ELSE attempt < 3 END
), outcomes AS (
    SELECT resource_id, page_offset, attempt AS attempt_no, request_id, http_status,
        CASE
            WHEN request_id IS NULL THEN 'not_recorded'
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status >= 500 THEN 'server_error'
            WHEN http_status >= 400 THEN 'client_error'
            WHEN elements IS NULL THEN 'invalid_body'
        END AS cause
    FROM walk LEFT JOIN measured_requests USING (resource_id, page_offset, attempt)
)
SELECT *,
    cause IN ('invalid_body', 'not_recorded') OR attempt_no = 3 AS gave_up,
    CASE WHEN NOT gave_up THEN 2 * attempt_no END AS retry_wait_seconds,
    concat('HTTP ' || http_status || ': ', CASE cause
        WHEN 'timeout' THEN 'the service did not answer in time'
        WHEN 'client_error' THEN 'the service refused the request'
        WHEN 'server_error' THEN 'the service failed'
        WHEN 'invalid_body' THEN 'the answer is not one JSON array'
        ELSE 'the request is due, but is not in the log'
    END) AS error
FROM outcomes
WHERE cause IS NOT NULL
