-- uses: clean_hospitals
SELECT hospital_ownership, count(*) AS row_count, ownership_category
FROM clean_hospitals
GROUP BY ALL
