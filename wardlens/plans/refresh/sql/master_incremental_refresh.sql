-- Rebuilds every hospital from the updated detail, which the incremental job must equal.
-- uses: standing_results, clean_readmissions, hospital_master
WITH updates AS (
    SELECT facility_id, measure_name, ratio, discharged, readmitted, true AS is_update
    FROM standing_results
    WHERE fiscal_year = (SELECT max(fiscal_year) FROM readmission_releases)
), detail AS (
    FROM updates
    UNION ALL
    SELECT facility_id, measure_name, excess_readmission_ratio,
        number_of_discharges, number_of_readmissions, false
    FROM clean_readmissions
    ANTI JOIN updates USING (facility_id, measure_name)
), rebuilt AS (
    SELECT
        facility_id,
        avg(ratio) AS avg_excess_readmission_ratio,
        max(ratio) AS max_excess_readmission_ratio,
        coalesce(sum(discharged), 0) AS total_discharges,
        coalesce(sum(readmitted), 0) AS total_readmissions,
        count(*) AS diagnosis_groups_reported,
        coalesce(max(ratio) > 1, false) AS is_penalized,
        round_even(total_readmissions / nullif(total_discharges, 0) * 1e4, 0) / 1e4
            AS readmission_rate,
        bool_or(is_update) AS is_update
    FROM detail
    GROUP BY facility_id
)
SELECT facility_id, r.* EXCLUDE (facility_id, is_update), mspb_score,
    coalesce(is_update, false) AS refreshed
FROM hospital_master
LEFT JOIN rebuilt AS r USING (facility_id)
