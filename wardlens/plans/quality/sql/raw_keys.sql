-- The padded id and the measure of every raw row.
SELECT dataset, padded_id(raw.facility_id) AS facility_id, measure
FROM (
    SELECT 'hospital_general_info', facility_id, NULL::VARCHAR FROM hospital_general_info
    UNION ALL SELECT 'readmissions', facility_id, measure_name FROM readmissions
    UNION ALL SELECT 'timely_effective_care', facility_id, measure_id FROM timely_effective_care
    UNION ALL SELECT 'medicare_spending', facility_id, NULL FROM medicare_spending
    UNION ALL SELECT 'complications_deaths', facility_id, measure_id FROM complications_deaths
) AS raw(dataset, facility_id, measure)
