-- The parsed death and complication rows.
SELECT
    padded_id(c.facility_id) AS facility_id,
    measure_id,
    lower(trim(compared_to_national, ' ')) AS verdict,
    number_in(score) AS rate,
    number_in(denominator) AS cases
FROM complications_deaths AS c
