-- uses: master_rows
SELECT
    spending_quartile,
    ['Lowest Spending', 'Below Average', 'Above Average', 'Highest Spending'][spending_quartile]
        AS quartile_label,
    count(*) AS hospital_count,
    rounded(favg(mspb_score), 4) AS avg_mspb,
    rounded(favg(star_rating), 2) AS avg_star_rating,
    rounded(favg(avg_excess_readmission_ratio), 4) AS avg_err,
    rounded(100 * favg(readmission_rate), 2) AS avg_readmission_pct
FROM (
    SELECT *, ntile(4) OVER (ORDER BY mspb_score, facility_id, row_seq) AS spending_quartile
    FROM master_rows
    WHERE mspb_score IS NOT NULL
    QUALIFY star_rating IS NOT NULL
)
GROUP BY spending_quartile
ORDER BY 1
