-- uses: listed_master, key_measure_scorecard, safety_scorecard, raw_keys
SELECT
    facility_id, hospital_name, state, star_rating, quality_tier,
    avg_excess_readmission_ratio, is_penalized, mspb_score,
    ed_wait_minutes, sepsis_bundle_pct, ed_volume,
    mortality_rate, harm_rate, measures_worse,
    datasets - 1 AS datasets_reporting
FROM listed_master
JOIN (SELECT facility_id, count(DISTINCT dataset) AS datasets FROM raw_keys GROUP BY ALL)
    USING (facility_id)
LEFT JOIN key_measure_scorecard USING (facility_id)
LEFT JOIN safety_scorecard USING (facility_id)
