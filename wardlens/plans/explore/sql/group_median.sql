-- uses: outcome_rows
SELECT measure_id, median(rate) AS median_rate
FROM outcome_rows
WHERE rate IS NOT NULL
GROUP BY measure_id
