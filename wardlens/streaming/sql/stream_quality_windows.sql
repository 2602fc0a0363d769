WITH deliveries AS (
    SELECT
        record_id,
        make_timestamp(epoch_us(issued_at))::DATE AS issue_day,
        epoch_us(received_at) - epoch_us(issued_at) > 86400000000 AS is_late,
        number_in(excess_readmission_ratio) AS ratio
    FROM readmission_releases
)
SELECT
    issue_day,
    count(*) AS deliveries,
    count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (is_late) AS late_records,
    count(DISTINCT record_id) FILTER (ratio IS NULL) AS null_ratios,
    count(DISTINCT record_id) FILTER (ratio NOT BETWEEN 0.3 AND 3) AS out_of_range,
    if(10 * null_ratios > 3 * records OR out_of_range > 0, 'WARN', 'PASS') AS status
FROM deliveries
GROUP BY issue_day
