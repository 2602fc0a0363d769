-- Every master row with its quadrant.
-- uses: master_rows
SELECT m.*, coalesce(quadrant, 'Mixed Performance') AS performance_quadrant
FROM master_rows AS m
-- The named quadrants, by rating band and by whether the mean ratio is 1 or more.
LEFT JOIN (VALUES
    (4, 'inf'::DOUBLE, false, 'High Quality / Low Readmissions'),
    (4, 'inf'::DOUBLE, true, 'High Quality / High Readmissions'),
    ('-inf'::DOUBLE, 3, true, 'Low Quality / High Readmissions')
) AS quadrants(from_stars, below_stars, readmits_often, quadrant)
    ON star_rating >= from_stars AND star_rating < below_stars
    AND readmits_often = (avg_excess_readmission_ratio >= 1)
