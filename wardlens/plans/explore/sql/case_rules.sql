-- uses: performance_quadrants
SELECT performance_quadrant, count(*) AS row_count FROM performance_quadrants GROUP BY ALL
