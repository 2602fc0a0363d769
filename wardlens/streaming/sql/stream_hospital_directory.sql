-- uses: standing_listings
SELECT
    facility_id, release_date, record_id, hospital_name, state, star_rating,
    lag(release_date) OVER timeline AS previous_release_date,
    lag(star_rating) OVER timeline AS previous_star_rating
FROM standing_listings
WINDOW timeline AS (PARTITION BY facility_id ORDER BY release_date)
QUALIFY lead(release_date) OVER timeline IS NULL
