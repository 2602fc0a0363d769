-- uses: clean_hospitals, clean_timely_care, outcome_rows
SELECT facility_id, hospital_name, state, care_rows, outcome_rows
FROM clean_hospitals
LEFT JOIN (SELECT facility_id, count(*) AS care_rows FROM clean_timely_care GROUP BY ALL)
    USING (facility_id)
LEFT JOIN (SELECT facility_id, count(*) AS outcome_rows FROM outcome_rows GROUP BY ALL)
    USING (facility_id)
