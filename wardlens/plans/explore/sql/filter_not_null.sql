-- uses: clean_readmissions
SELECT
    facility_id, measure_name, number_of_discharges, number_of_readmissions,
    excess_readmission_ratio, predicted_readmission_rate, expected_readmission_rate
FROM clean_readmissions
WHERE COLUMNS('^number_of_|_readmission_') IS NOT NULL
