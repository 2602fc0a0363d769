-- uses: clean_spending
SELECT facility_id, mspb_score, above_national_median
FROM clean_spending
WHERE facility_id IS NOT NULL
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY facility_id)
