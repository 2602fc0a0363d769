-- uses: readmission_rollup
SELECT facility_id, total_discharges
FROM readmission_rollup
ORDER BY total_discharges DESC, facility_id
