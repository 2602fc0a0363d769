-- Walks every resource page by page.
-- uses: measured_requests
WITH RECURSIVE answers AS (
    SELECT DISTINCT ON (resource_id, page_offset) resource_id, page_offset, elements, body
    FROM measured_requests
    WHERE attempt <= 3 AND http_status < 400
    ORDER BY request_id
), walk AS (
    SELECT * FROM answers WHERE page_offset = 0
    UNION ALL
    SELECT a.*
    FROM walk AS w
    JOIN answers AS a ON a.resource_id = w.resource_id AND a.page_offset = w.page_offset + 500
    WHERE w.elements >= 500
), items AS (
    SELECT resource_id, page_offset,
        unnest(range(elements)) AS row_in_page, unnest(body -> '$[*]') AS item
    FROM walk
    WHERE resource_id IN (SELECT resource_id FROM walk WHERE elements < 500)
)
SELECT
    resource_id, page_offset, row_in_page,
    item ->> 'facility_id' AS facility_id,
    item ->> 'measure_id' AS measure_id,
    item ->> 'score' AS score,
    item ->> 'sample_size' AS sample_size
FROM items
