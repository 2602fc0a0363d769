-- uses: raw_keys
SELECT dataset, facility_id, count(*) AS row_count
FROM raw_keys
ANTI JOIN (FROM raw_keys WHERE dataset = 'hospital_general_info') USING (facility_id)
WHERE facility_id IS NOT NULL
GROUP BY ALL
