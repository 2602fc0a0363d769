-- uses: standing_results
SELECT facility_id, fiscal_year, measure_name, record_id,
    discharged AS number_of_discharges,
    readmitted AS number_of_readmissions,
    ratio AS excess_readmission_ratio
FROM standing_results
