-- uses: readmission_rollup
SELECT
    facility_id,
    rounded(100 * total_readmissions / nullif(total_discharges, 0), 2) AS readmission_pct
FROM readmission_rollup
