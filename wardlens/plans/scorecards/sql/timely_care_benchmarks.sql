-- uses: scored_care
WITH reports AS (
    SELECT *,
        sum(score_numeric * cases) FILTER (cases > 0) OVER (PARTITION BY measure_id)
            / sum(cases) FILTER (cases > 0) OVER (PARTITION BY measure_id) AS nation
    FROM scored_care
    WHERE is_listed
)
SELECT
    state,
    measure_id,
    count(*) AS reports,
    count(DISTINCT facility_id) AS hospitals,
    median(score_numeric) AS median_score,
    sum(score_numeric * cases) FILTER (cases > 0) / sum(cases) FILTER (cases > 0) AS weighted_score,
    any_value(nation) AS national_weighted_score
FROM reports
GROUP BY ALL
