-- uses: clean_hospitals
SELECT state, count(*) AS row_count, hhs_region FROM clean_hospitals GROUP BY ALL
