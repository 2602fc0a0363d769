-- uses: master_rows
SELECT
    facility_id, hospital_name, state, star_rating, mspb_score,
    avg_excess_readmission_ratio, ownership_category, hospital_type,
    ntile(4) OVER cheapest_first AS spending_quartile,
    ntile(4) OVER best_first AS quality_quartile
FROM master_rows
WHERE COLUMNS(['star_rating', 'mspb_score']) IS NOT NULL
WINDOW
    cheapest_first AS (ORDER BY mspb_score, facility_id, row_seq),
    best_first AS (ORDER BY star_rating DESC, facility_id, row_seq)
