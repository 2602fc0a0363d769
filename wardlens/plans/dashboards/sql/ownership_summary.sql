-- uses: hospital_master
SELECT
    ownership_category,
    count(*) AS hospitals,
    rounded(favg(star_rating), 2) AS avg_stars,
    rounded(favg(mspb_score), 4) AS avg_spending,
    rounded(favg(avg_excess_readmission_ratio), 4) AS avg_readmission_ratio,
    rounded(100 * count(*) FILTER (is_penalized) / hospitals, 1) AS penalty_rate,
    sum(total_discharges) AS total_discharges
FROM hospital_master
GROUP BY ownership_category
HAVING ownership_category IS NOT NULL
ORDER BY avg_stars DESC, ownership_category
