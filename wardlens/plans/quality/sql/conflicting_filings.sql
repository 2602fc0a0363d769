-- uses: filings
SELECT dataset, facility_id, measure, period_end,
    count(*) AS reports, min(value) AS lowest, max(value) AS highest
FROM filings
WHERE measure IS NOT NULL AND value IS NOT NULL
GROUP BY dataset, facility_id, measure, period_end
HAVING count(DISTINCT value) > 1
