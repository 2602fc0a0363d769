-- uses: readmission_rollup
SELECT * REPLACE (
    round_even(avg_excess_readmission_ratio * 1e2, 0) / 1e2 AS avg_excess_readmission_ratio,
    round_even(max_excess_readmission_ratio * 1e2, 0) / 1e2 AS max_excess_readmission_ratio,
    round_even(total_discharges, 0) AS total_discharges,
    round_even(total_readmissions, 0) AS total_readmissions
)
FROM readmission_rollup
