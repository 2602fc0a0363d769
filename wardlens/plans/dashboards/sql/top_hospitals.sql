-- uses: performance_quadrants
SELECT
    facility_id, hospital_name, city, state, hospital_type, ownership_category,
    star_rating, avg_excess_readmission_ratio, readmission_rate, mspb_score, performance_quadrant
FROM performance_quadrants
WHERE star_rating IS NOT NULL
ORDER BY star_rating DESC, avg_excess_readmission_ratio, facility_id, row_seq
LIMIT 20
