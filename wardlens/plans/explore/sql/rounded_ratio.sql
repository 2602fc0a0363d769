-- uses: clean_readmissions
SELECT
    facility_id, measure_name, excess_readmission_ratio,
    round_even(number_of_readmissions / nullif(number_of_discharges, 0) * 1e4, 0) / 1e4
        AS readmission_rate
FROM clean_readmissions
