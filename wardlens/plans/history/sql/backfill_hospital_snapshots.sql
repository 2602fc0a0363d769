-- Works out every quarter on its own, from the records received by its last day.
-- uses: owner_categories
WITH listings AS (
    SELECT *, padded_id(facility_id) AS id, make_timestamp(epoch_us(received_at))::DATE AS day
    FROM hospital_releases
), quarters AS (
    SELECT DISTINCT last_day(date_trunc('quarter', day) + INTERVAL 2 MONTH) AS as_of FROM listings
), hospitals AS (
    SELECT *
    FROM listings JOIN quarters ON day <= as_of
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY release_date DESC, record_id DESC) = 1
), results AS (
    SELECT as_of, padded_id(facility_id) AS id, fiscal_year,
        number_in(excess_readmission_ratio) AS ratio, number_in(number_of_discharges) AS discharged
    FROM readmission_releases JOIN quarters ON make_timestamp(epoch_us(received_at))::DATE <= as_of
    WHERE facility_id IS NOT NULL AND measure_name IS NOT NULL
    QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY as_of, id) AND row_number() OVER (
        PARTITION BY as_of, id, fiscal_year, measure_name ORDER BY record_id DESC
    ) = 1
), years AS (
    SELECT as_of, id, fiscal_year,
        avg(ratio) AS avg_excess_readmission_ratio,
        coalesce(sum(discharged), 0) AS total_discharges,
        coalesce(bool_or(ratio > 1), false) AS is_penalized
    FROM results
    GROUP BY ALL
)
SELECT
    as_of, id AS facility_id, release_date, state, ownership_category,
    number_in(hospital_overall_rating) AS star_rating,
    fiscal_year, avg_excess_readmission_ratio, total_discharges, is_penalized
FROM hospitals
LEFT JOIN owner_categories USING (hospital_ownership)
LEFT JOIN years USING (as_of, id)
