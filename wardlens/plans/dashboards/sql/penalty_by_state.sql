-- uses: clean_hospitals, readmission_rollup
SELECT
    state,
    count(*) AS total_hospitals,
    count(*) FILTER (is_penalized) AS penalized_count,
    rounded(100 * penalized_count / total_hospitals, 1) AS penalty_rate_pct,
    rounded(favg(avg_excess_readmission_ratio), 4) AS avg_err,
    sum(total_discharges) AS total_state_discharges
FROM clean_hospitals
JOIN readmission_rollup USING (facility_id)
GROUP BY state
ORDER BY penalty_rate_pct DESC, state
