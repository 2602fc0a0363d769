-- uses: clean_readmissions
SELECT
    measure_name,
    count(DISTINCT facility_id) AS hospitals_reporting,
    rounded(favg(ratio), 4) AS avg_err,
    rounded(quantile_cont(ratio, 0.25), 4) AS p25_err,
    rounded(quantile_cont(ratio, 0.5), 4) AS median_err,
    rounded(quantile_cont(ratio, 0.75), 4) AS p75_err,
    sum(number_of_readmissions) AS total_readmissions,
    sum(number_of_discharges) AS total_discharges,
    rounded(100 * total_readmissions / nullif(total_discharges, 0), 2) AS raw_readmission_rate_pct
FROM (SELECT *, excess_readmission_ratio AS ratio FROM clean_readmissions)
WHERE ratio IS NOT NULL
GROUP BY measure_name
ORDER BY avg_err DESC, measure_name
