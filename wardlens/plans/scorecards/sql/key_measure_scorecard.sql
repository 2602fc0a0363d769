-- uses: clean_timely_care
WITH volumes AS (
    SELECT facility_id, lower(trim(score, ' ')) AS ed_volume,
        list_position(['low', 'medium', 'high', 'very high'], ed_volume) AS busyness
    FROM clean_timely_care
    WHERE measure_id = 'EDV' AND busyness > 0 AND score IS NOT NULL
    GROUP BY facility_id, ed_volume
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY count(*) DESC, busyness DESC) = 1
)
SELECT
    facility_id,
    round(avg(score_numeric) FILTER (measure_id = 'OP_18b'), 10) AS ed_wait_minutes,
    round(avg(score_numeric) FILTER (measure_id = 'OP_22'), 10) AS left_unseen_pct,
    round(avg(score_numeric) FILTER (measure_id = 'OP_23'), 10) AS head_ct_pct,
    round(avg(score_numeric) FILTER (measure_id = 'IMM_3'), 10) AS staff_vaccination_pct,
    round(avg(score_numeric) FILTER (measure_id = 'SEP_1'), 10) AS sepsis_bundle_pct,
    ed_volume
FROM clean_timely_care
LEFT JOIN volumes USING (facility_id)
WHERE is_key_measure AND facility_id IS NOT NULL
GROUP BY ALL
