-- uses: clean_timely_care
SELECT
    measure_id,
    quantile_cont(score_numeric, 0.25) AS p25,
    quantile_cont(score_numeric, 0.5) AS p50,
    quantile_cont(score_numeric, 0.75) AS p75
FROM clean_timely_care
WHERE score_numeric IS NOT NULL
GROUP BY measure_id
