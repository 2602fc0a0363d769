-- uses: clean_readmissions, listed_hospitals
SELECT state, measure_name,
    count(*) AS hospitals,
    sum(discharged) AS discharges,
    sum(excess) AS net_excess_readmissions,
    sum(greatest(excess, 0)) AS avoidable_readmissions,
    1000 * avoidable_readmissions / discharges AS avoidable_per_1000
FROM (
    SELECT facility_id, measure_name, sum(number_of_discharges) AS discharged,
        sum(number_of_discharges * (predicted_readmission_rate - expected_readmission_rate)) / 100
            AS excess
    FROM clean_readmissions
    WHERE measure_name IS NOT NULL AND number_of_discharges > 0
        AND predicted_readmission_rate BETWEEN 0 AND 50
        AND expected_readmission_rate BETWEEN 0 AND 50
    GROUP BY facility_id, measure_name
)
JOIN listed_hospitals USING (facility_id)
GROUP BY state, measure_name
