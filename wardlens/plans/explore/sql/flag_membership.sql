-- uses: clean_timely_care
SELECT care_area, measure_id, count(*) AS row_count, is_key_measure
FROM clean_timely_care
GROUP BY ALL
