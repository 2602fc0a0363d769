-- uses: clean_hospitals, clean_readmissions
WITH paired AS (
    SELECT facility_id, h.hospital_name, h.state, ownership_category,
        list(excess_readmission_ratio) FILTER (excess_readmission_ratio IS NOT NULL) AS ratios
    FROM clean_hospitals AS h
    JOIN clean_readmissions USING (facility_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ratios),
    len(ratios) AS conditions_reported,
    len(ratios) AS conditions_above_expected,
    rounded(list_avg(ratios), 4) AS avg_err_all_conditions,
    rounded(list_max(ratios), 4) AS worst_err
FROM paired
WHERE len(ratios) >= 4 AND list_min(ratios) > 1
ORDER BY avg_err_all_conditions DESC, facility_id, hospital_name, state, ownership_category
LIMIT 25
