-- uses: clean_timely_care
SELECT measure_id, count(DISTINCT facility_id) AS hospitals FROM clean_timely_care GROUP BY ALL
