-- uses: clean_readmissions
SELECT
    facility_id,
    sum(round(excess_readmission_ratio * 1e8)) / (count(excess_readmission_ratio) * 1e8)
        AS avg_excess_readmission_ratio,
    max(excess_readmission_ratio) AS max_excess_readmission_ratio,
    coalesce(sum(number_of_discharges), 0) AS total_discharges,
    coalesce(sum(number_of_readmissions), 0) AS total_readmissions,
    count(*) AS diagnosis_groups_reported,
    bool_or(has_excess_readmissions) AS is_penalized
FROM clean_readmissions
WHERE facility_id IS NOT NULL
GROUP BY facility_id
