-- uses: hospital_master
WITH pairs AS (
    SELECT unnest([ownership_category, 'All']) AS owner, star_rating AS stars, mspb_score AS cost
    FROM hospital_master
    WHERE stars IS NOT NULL AND cost IS NOT NULL
), ranked AS (
    SELECT
        *,
        rank() OVER by_stars + count(*) OVER by_stars AS star_rank,
        rank() OVER by_cost + count(*) OVER by_cost AS cost_rank
    FROM pairs
    WHERE owner IS NOT NULL
    WINDOW
        by_stars AS (PARTITION BY owner ORDER BY stars),
        by_cost AS (PARTITION BY owner ORDER BY cost)
)
SELECT
    owner AS ownership_category,
    count(*) AS hospitals,
    if(min(stars) < max(stars) AND min(cost) < max(cost), corr(stars, cost), NULL) AS pearson_r,
    if(pearson_r IS NOT NULL, corr(star_rank, cost_rank), NULL) AS spearman_r,
    if(min(cost) < max(cost), regr_slope(stars, cost), NULL) AS stars_per_unit_spending
FROM ranked
GROUP BY owner
UNION ALL
SELECT 'All', 0, NULL, NULL, NULL WHERE NOT EXISTS (FROM pairs)
