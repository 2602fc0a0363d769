-- uses: standing_listings, listed_hospitals
WITH starts AS (
    SELECT facility_id, hospital_name, state, hospital_type, hospital_ownership,
        has_emergency, star_rating,
        json_array(hospital_name, state, hospital_type, hospital_ownership, has_emergency, star_rating + 0.0)::VARCHAR
            AS attributes
    FROM listed_hospitals
), winners AS (
    SELECT DISTINCT ON (facility_id) *
    FROM (FROM starts UNION ALL BY NAME FROM standing_listings)
    ORDER BY release_date DESC NULLS LAST
)
SELECT
    w.* EXCLUDE (attributes, record_id),
    CASE
        WHEN s.attributes IS NULL THEN 'inserted'
        WHEN s.attributes <> w.attributes THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM winners AS w
LEFT JOIN starts AS s USING (facility_id)
