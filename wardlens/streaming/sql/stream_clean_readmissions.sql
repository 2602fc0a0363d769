-- uses: listed_hospitals
SELECT DISTINCT
    record_id,
    padded_id(r.facility_id) AS facility_id,
    fiscal_year,
    measure_name,
    number_in(r.excess_readmission_ratio) AS excess_readmission_ratio,
    coalesce(number_in(r.excess_readmission_ratio) > 1, false) AS has_excess_readmissions,
    state, hhs_region, ownership_category
FROM readmission_releases AS r
LEFT JOIN listed_hospitals AS h ON h.facility_id = padded_id(r.facility_id)
