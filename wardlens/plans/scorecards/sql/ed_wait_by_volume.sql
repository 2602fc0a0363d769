-- uses: key_measure_scorecard, listed_hospitals
SELECT
    hhs_region,
    ed_volume,
    count(*) AS hospitals,
    quantile_cont(ed_wait_minutes, 0.5) AS median_wait,
    quantile_cont(ed_wait_minutes, 0.9) AS p90_wait,
    avg(left_unseen_pct) AS avg_left_unseen_pct
FROM key_measure_scorecard
JOIN listed_hospitals USING (facility_id)
WHERE has_emergency AND ed_volume IS NOT NULL AND ed_wait_minutes IS NOT NULL
GROUP BY ALL
