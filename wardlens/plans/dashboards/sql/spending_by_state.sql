-- uses: hospital_master
SELECT
    state,
    count(mspb_score) AS hospitals,
    rounded(favg(mspb_score), 4) AS avg_mspb,
    rounded(min(mspb_score), 4) AS min_mspb,
    rounded(max(mspb_score), 4) AS max_mspb,
    count(*) FILTER (above_national_median) AS above_median_count,
    rounded(100 * above_median_count / hospitals, 1) AS pct_above_median
FROM hospital_master
GROUP BY state
HAVING hospitals > 0
ORDER BY avg_mspb DESC, state
