SELECT dataset, column_name, raw_value, count(*) AS row_count
FROM (
    SELECT 'hospital_general_info', 'hospital_overall_rating', hospital_overall_rating
    FROM hospital_general_info
    UNION ALL
    SELECT 'readmissions', name, value
    FROM (UNPIVOT readmissions ON COLUMNS('^number_of_|_readmission_'))
    UNION ALL
    SELECT 'timely_effective_care', 'score', score
    FROM timely_effective_care WHERE measure_id IS DISTINCT FROM 'EDV'
    UNION ALL SELECT 'medicare_spending', 'score', score FROM medicare_spending
    UNION ALL SELECT 'complications_deaths', 'score', score FROM complications_deaths
) AS cells(dataset, column_name, raw_value)
WHERE raw_value IS NOT NULL AND number_in(raw_value) IS NULL
GROUP BY ALL
