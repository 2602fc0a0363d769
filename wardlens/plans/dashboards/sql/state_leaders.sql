-- uses: listed_master
SELECT
    state,
    row_number() OVER (
        PARTITION BY state ORDER BY star_rating DESC, avg_excess_readmission_ratio, facility_id
    ) AS state_rank,
    facility_id, hospital_name, star_rating, avg_excess_readmission_ratio,
    count(*) OVER (PARTITION BY state) AS rated_in_state
FROM listed_master
WHERE state IS NOT NULL AND star_rating BETWEEN 1 AND 5
QUALIFY state_rank <= 5
