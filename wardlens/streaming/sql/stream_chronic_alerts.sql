-- uses: standing_results
SELECT facility_id, fiscal_year,
    count(ratio) AS conditions_reported, avg(ratio) AS avg_err, max(ratio) AS worst_err
FROM standing_results
GROUP BY ALL
HAVING count(ratio) >= 4 AND min(ratio) > 1
