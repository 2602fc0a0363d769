-- The readmission record that stands for each hospital, year and diagnosis group.
SELECT
    padded_id(r.facility_id) AS facility_id, fiscal_year, measure_name, record_id, issued_at,
    number_in(number_of_discharges) AS discharged,
    number_in(number_of_readmissions) AS readmitted,
    number_in(excess_readmission_ratio) AS ratio
FROM readmission_releases AS r
WHERE r.facility_id IS NOT NULL AND measure_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY padded_id(r.facility_id), fiscal_year, measure_name ORDER BY record_id DESC
) = 1
