-- Each hospital's yearly outcome and the UTC day on which it was first issued.
-- uses: standing_results
SELECT facility_id, fiscal_year,
    coalesce(max(ratio) > 1, false) AS penalized,
    make_timestamp(epoch_us(min(issued_at)))::DATE AS issue_day
FROM standing_results
GROUP BY facility_id, fiscal_year
