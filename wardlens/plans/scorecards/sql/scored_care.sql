-- The care rows that have a measure and a number, with their listed hospital's state.
-- uses: clean_timely_care, listed_hospitals
SELECT facility_id, h.state, measure_id, score_numeric,
    number_in(sample_size) AS cases, row_seq IS NOT NULL AS is_listed
FROM clean_timely_care
LEFT JOIN listed_hospitals AS h USING (facility_id)
WHERE measure_id IS NOT NULL AND score_numeric IS NOT NULL
