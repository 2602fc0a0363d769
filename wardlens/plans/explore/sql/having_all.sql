-- uses: clean_readmissions
SELECT facility_id, count(excess_readmission_ratio) AS row_count
FROM clean_readmissions
WHERE facility_id IS NOT NULL
GROUP BY facility_id
HAVING row_count >= 4 AND max(excess_readmission_ratio) < 1
