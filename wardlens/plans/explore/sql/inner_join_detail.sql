-- uses: clean_readmissions, listed_hospitals
SELECT facility_id, measure_name, excess_readmission_ratio,
    hhs_region, ownership_category, star_rating
FROM clean_readmissions
JOIN listed_hospitals USING (facility_id)
