-- uses: clean_hospitals
SELECT DISTINCT
    ownership_category,
    star_rating,
    count(*) OVER (PARTITION BY ownership_category, star_rating) AS hospital_count,
    rounded(100 * hospital_count / count(*) OVER (PARTITION BY ownership_category), 1)
        AS pct_of_ownership_type
FROM clean_hospitals
WHERE COLUMNS(['ownership_category', 'star_rating']) IS NOT NULL
ORDER BY 1, 2
