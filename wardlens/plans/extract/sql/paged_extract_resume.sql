-- One uninterrupted walk, which a stopped and resumed extraction must equal.
-- uses: measured_requests
WITH RECURSIVE good AS MATERIALIZED (
    SELECT resource_id, page_offset, arg_min(elements, request_id) AS elements
    FROM measured_requests
    WHERE elements IS NOT NULL
    GROUP BY ALL
), walk(resource_id, pages_landed, rows_landed, next_offset) AS (
    SELECT DISTINCT resource_id, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM api_pages
    UNION ALL
    SELECT w.resource_id, pages_landed + 1, rows_landed + elements,
        if(elements >= 500, next_offset + 500, NULL)
    FROM walk AS w
    JOIN good AS g ON g.resource_id = w.resource_id AND page_offset = next_offset
)
SELECT resource_id, if(next_offset IS NULL, 'complete', 'incomplete') AS status,
    pages_landed, rows_landed, next_offset
FROM walk
QUALIFY pages_landed = max(pages_landed) OVER (PARTITION BY resource_id)
