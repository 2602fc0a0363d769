-- The directory record that stands for each hospital and release.
SELECT
    padded_id(r.facility_id) AS facility_id, release_date, record_id,
    hospital_name, state, hospital_type, hospital_ownership,
    coalesce(lower(emergency_services) = 'yes', false) AS has_emergency,
    number_in(hospital_overall_rating) AS star_rating,
    json_array(hospital_name, state, hospital_type, hospital_ownership, has_emergency, star_rating + 0.0)::VARCHAR
        AS attributes
FROM hospital_releases AS r
WHERE r.facility_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY padded_id(r.facility_id), release_date ORDER BY record_id DESC
) = 1
