-- uses: measured_requests
SELECT
    make_timestamp(epoch_us(requested_at))::DATE AS request_day,
    http_status,
    count(*) AS requests,
    count(*) FILTER (attempt > 1) AS retries,
    count(DISTINCT resource_id) AS resources,
    coalesce(sum(elements), 0)::BIGINT AS rows_returned,
    quantile_cont(elapsed_ms, 0.5) AS median_ms,
    quantile_cont(elapsed_ms, 0.95) AS p95_ms
FROM measured_requests
GROUP BY ALL
