-- The sketch only nominates ids; their counts are exact.
-- uses: raw_keys
SELECT
    dataset,
    facility_id,
    count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS total_rows
FROM raw_keys
WHERE facility_id IS NOT NULL AND dataset <> 'hospital_general_info'
GROUP BY dataset, facility_id
QUALIFY estimated_rows * 100 >= total_rows
