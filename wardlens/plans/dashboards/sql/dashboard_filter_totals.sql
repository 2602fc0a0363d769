-- uses: hospital_master
SELECT
    region AS hhs_region,
    owner AS ownership_category,
    tier AS quality_tier,
    count(*) AS hospitals,
    avg(star_rating) AS avg_star_rating,
    avg(mspb_score) AS avg_mspb_score,
    avg(is_penalized::INT) AS penalized_share,
    sum(total_readmissions) / nullif(sum(total_discharges), 0) AS pooled_readmission_rate
FROM hospital_master,
    unnest([coalesce(hhs_region, 'Unknown'), 'All']) AS r(region),
    unnest([coalesce(ownership_category, 'Unknown'), 'All']) AS o(owner),
    unnest([coalesce(quality_tier, 'Unknown'), 'All']) AS t(tier)
GROUP BY region, owner, tier
