-- uses: outcome_rows
WITH weighted AS (
    SELECT
        *,
        if(rate IS NOT NULL AND cases > 0 AND measure_id ^@ 'MORT_', cases, NULL) AS death_cases,
        if(rate IS NOT NULL AND cases > 0 AND measure_id ^@ 'SAFE_', cases, NULL) AS harm_cases
    FROM outcome_rows
    WHERE facility_id IS NOT NULL
)
SELECT
    facility_id,
    count(DISTINCT measure_id) FILTER (rate IS NOT NULL) AS measures_reported,
    count(DISTINCT measure_id) FILTER (verdict = 'better') AS measures_better,
    count(DISTINCT measure_id) FILTER (verdict = 'worse') AS measures_worse,
    sum(rate * death_cases) / sum(death_cases) AS mortality_rate,
    sum(rate * harm_cases) / sum(harm_cases) AS harm_rate
FROM weighted
GROUP BY facility_id
