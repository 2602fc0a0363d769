-- The rows of the four measure tables that have an id, with their number and period end.
SELECT dataset, padded_id(f.facility_id) AS facility_id, measure, number_in(f.figure) AS value,
    CASE WHEN regexp_full_match(end_date, ' *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}) *')
        THEN try_strptime(trim(end_date), ['%m/%d/%Y', '%Y-%m-%d'])::DATE
    END AS period_end
FROM (
    SELECT 'readmissions', facility_id, measure_name, excess_readmission_ratio, end_date
    FROM readmissions
    UNION ALL
    SELECT 'timely_effective_care', facility_id, measure_id, score, end_date
    FROM timely_effective_care
    UNION ALL
    SELECT 'medicare_spending', facility_id, 'MSPB', score, end_date FROM medicare_spending
    UNION ALL
    SELECT 'complications_deaths', facility_id, measure_id, score, end_date
    FROM complications_deaths
) AS f(dataset, facility_id, measure, figure, end_date)
WHERE f.facility_id IS NOT NULL
