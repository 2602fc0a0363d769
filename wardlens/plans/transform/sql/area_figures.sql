-- The summary figures once per state and once per region.
-- uses: hospital_master
SELECT
    state,
    hhs_region,
    count(DISTINCT state) AS state_count,
    count(*) AS hospital_count,
    round_even(avg(star_rating) * 1e2, 0) / 1e2 AS avg_star_rating,
    median(star_rating) AS median_star_rating,
    avg(is_penalized::INT) AS pct_penalized,
    avg(readmission_rate) AS avg_readmission_rate,
    round_even(sum(round(mspb_score * 1e6)) / (count(mspb_score) * 1e6) * 1e4, 0) / 1e4
        AS avg_mspb_score,
    coalesce(sum(total_discharges), 0) AS total_discharges,
    round_even(count(*) FILTER (ownership_category = 'Non-Profit') / count(*) * 1e4, 0) / 1e4
        AS pct_nonprofit,
    round_even(count(*) FILTER (ownership_category = 'For-Profit') / count(*) * 1e4, 0) / 1e4
        AS pct_forprofit,
    round_even(count(*) FILTER (ownership_category = 'Government') / count(*) * 1e4, 0) / 1e4
        AS pct_government
FROM hospital_master
GROUP BY GROUPING SETS (state, hhs_region)
