WITH records AS (
    SELECT feed, record_id, count(*) AS deliveries,
        date_trunc('month', make_timestamp(epoch_us(min(issued_at))))::DATE AS issue_month,
        (epoch_us(min(received_at)) - epoch_us(min(issued_at))) / 3.6e9 AS hours
    FROM (
        SELECT 'hospital_releases' AS feed, record_id, issued_at, received_at FROM hospital_releases
        UNION ALL
        SELECT 'readmission_releases', record_id, issued_at, received_at FROM readmission_releases
    )
    GROUP BY feed, record_id
)
SELECT feed, issue_month,
    count(*) AS records,
    sum(deliveries - 1)::BIGINT AS redeliveries,
    count(*) FILTER (hours > 24) AS late_records,
    quantile_cont(hours, 0.5) AS median_hours,
    quantile_cont(hours, 0.95) AS p95_hours,
    quantile_cont(hours, 0.99) AS p99_hours,
    max(hours) AS max_hours
FROM records
GROUP BY feed, issue_month
