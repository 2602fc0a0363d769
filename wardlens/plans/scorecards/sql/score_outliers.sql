-- uses: clean_timely_care
WITH spread AS (
    SELECT
        *,
        quantile_cont(score_numeric, 0.25) OVER (PARTITION BY measure_id) AS q1,
        quantile_cont(score_numeric, 0.75) OVER (PARTITION BY measure_id) AS q3
    FROM clean_timely_care
    WHERE measure_id IS NOT NULL
)
SELECT
    facility_id, measure_id, score_numeric,
    q1 - 3 * (q3 - q1) AS lower_fence,
    q3 + 3 * (q3 - q1) AS upper_fence,
    if(score_numeric < lower_fence, 'low', 'high') AS direction
FROM spread
WHERE score_numeric NOT BETWEEN lower_fence AND upper_fence
