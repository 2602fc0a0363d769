-- The hospital table with the directory's file order.
-- uses: directory_rows, readmission_rollup, clean_spending
SELECT
    *,
    round_even(total_readmissions / nullif(total_discharges, 0) * 1e4, 0) / 1e4 AS readmission_rate,
    CASE WHEN star_rating BETWEEN 0 AND 5 THEN
        ['Below Average', 'Average', 'Above Average', 'Excellent'][greatest(ceil(star_rating)::INT - 1, 1)]
    END AS quality_tier
FROM directory_rows
LEFT JOIN readmission_rollup USING (facility_id)
LEFT JOIN (
    SELECT DISTINCT ON (facility_id) facility_id, mspb_score, above_national_median
    FROM clean_spending
    ORDER BY facility_id, row_seq
) USING (facility_id)
