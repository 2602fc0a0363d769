-- uses: measured_requests, paged_extract_resume
WITH answers AS (
    SELECT DISTINCT ON (resource_id, page_offset) resource_id, page_offset, elements, body
    FROM measured_requests
    JOIN paged_extract_resume USING (resource_id)
    WHERE elements IS NOT NULL AND page_offset IN range(0, pages_landed * 500, 500)
    ORDER BY request_id
), items AS (
    SELECT resource_id, page_offset,
        unnest(range(elements)) AS row_in_page, unnest(body -> '$[*]') AS item
    FROM answers
)
SELECT
    resource_id, page_offset, row_in_page,
    item ->> 'facility_id' AS facility_id,
    item ->> 'measure_id' AS measure_id,
    item ->> 'score' AS score,
    item ->> 'sample_size' AS sample_size
FROM items
