-- uses: hospital_master
SELECT
    hhs_region,
    quality_tier,
    count(*) AS hospital_count,
    rounded(100 * favg(readmission_rate), 2) AS avg_readmission_pct,
    rounded(favg(mspb_score), 4) AS avg_spending_ratio
FROM hospital_master
GROUP BY ALL
HAVING hhs_region IS NOT NULL
ORDER BY 1, 2
