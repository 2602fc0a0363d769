-- uses: standing_results
WITH years AS (
    SELECT
        measure_name,
        fiscal_year,
        count(ratio) AS hospitals_reporting,
        avg((ratio > 1)::INT) AS excess_share,
        sum(readmitted) FILTER (discharged > 0)
            / sum(discharged) FILTER (discharged > 0 AND readmitted IS NOT NULL) AS pooled_rate
    FROM standing_results
    GROUP BY ALL
)
SELECT y.*, y.pooled_rate - earlier.pooled_rate AS rate_change
FROM years AS y
LEFT JOIN years AS earlier
    ON earlier.measure_name = y.measure_name AND earlier.fiscal_year = y.fiscal_year - 1
