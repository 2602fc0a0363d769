-- uses: standing_listings
SELECT
    facility_id,
    row_number() OVER timeline AS version_no,
    hospital_name, state, hospital_type, hospital_ownership, has_emergency, star_rating,
    release_date AS valid_from,
    lead(release_date) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    FROM standing_listings
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY facility_id ORDER BY release_date)
)
WINDOW timeline AS (PARTITION BY facility_id ORDER BY release_date)
