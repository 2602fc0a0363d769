-- uses: clean_readmissions, listed_hospitals
SELECT
    facility_id, measure_name, excess_readmission_ratio,
    predicted_readmission_rate, expected_readmission_rate,
    number_of_readmissions, number_of_discharges,
    concat_ws(
        ',',
        if(facility_id IS NULL, 'missing_id', NULL),
        if(facility_id IS NOT NULL AND row_seq IS NULL, 'unknown_id', NULL),
        if(excess_readmission_ratio NOT BETWEEN 0.3 AND 3, 'ratio_range', NULL),
        if(predicted_readmission_rate NOT BETWEEN 0 AND 50
            OR expected_readmission_rate NOT BETWEEN 0 AND 50, 'rate_range', NULL),
        if(number_of_readmissions < 0
            OR number_of_readmissions > number_of_discharges, 'counts', NULL),
        if(expected_readmission_rate > 0 AND round(abs(
            excess_readmission_ratio - predicted_readmission_rate / expected_readmission_rate
        ), 12) > 0.001, 'ratio_mismatch', NULL)
    ) AS reasons
FROM clean_readmissions
LEFT JOIN listed_hospitals USING (facility_id)
WHERE reasons <> ''
