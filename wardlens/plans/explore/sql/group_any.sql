-- uses: clean_readmissions
SELECT facility_id, count(excess_readmission_ratio) < count(*) AS has_gap
FROM clean_readmissions
GROUP BY facility_id
