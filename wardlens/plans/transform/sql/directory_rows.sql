-- The cleaned directory with its file order.
-- uses: state_regions, owner_categories
SELECT
    row_seq,
    padded_id(g.facility_id) AS facility_id,
    hospital_name, address, city, state, zip_code, county_name, phone_number,
    hospital_type, hospital_ownership, ownership_category, hhs_region,
    coalesce(lower(emergency_services) = 'yes', false) AS has_emergency,
    number_in(hospital_overall_rating) AS star_rating
FROM hospital_general_info AS g
LEFT JOIN state_regions USING (state)
LEFT JOIN owner_categories USING (hospital_ownership)
