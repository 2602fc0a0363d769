-- uses: clean_timely_care
SELECT measure_id, count(*) AS row_count, measure_description FROM clean_timely_care GROUP BY ALL
