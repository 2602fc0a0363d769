-- uses: clean_readmissions, outcome_rows
WITH ratios AS (
    SELECT facility_id, measure_name, 'MORT_' || measure_name AS measure_id,
        round(avg(excess_readmission_ratio), 12) AS ratio
    FROM clean_readmissions
    GROUP BY facility_id, measure_name
), deaths AS (
    SELECT facility_id, measure_id, round(avg(rate), 12) AS rate FROM outcome_rows GROUP BY ALL
)
SELECT
    measure_name,
    count(*) AS hospitals,
    avg(ratio) AS avg_err,
    avg(rate) AS avg_mortality_rate,
    if(min(ratio) < max(ratio) AND min(rate) < max(rate), corr(ratio, rate), NULL) AS pearson_r
FROM ratios
JOIN deaths USING (facility_id, measure_id)
WHERE ratio IS NOT NULL AND rate IS NOT NULL
GROUP BY measure_name
