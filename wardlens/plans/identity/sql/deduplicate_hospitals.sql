SELECT
    padded_id(g.facility_id) AS facility_id,
    row_seq, hospital_name, state, hospital_ownership, hospital_overall_rating,
    count(*) OVER hospital AS copies,
    count(DISTINCT json_array(hospital_name, state, hospital_ownership, hospital_overall_rating))
        OVER hospital > 1 AS has_conflict
FROM hospital_general_info AS g
WHERE g.facility_id IS NOT NULL
WINDOW hospital AS (PARTITION BY padded_id(g.facility_id))
QUALIFY row_seq = min(row_seq) OVER hospital
