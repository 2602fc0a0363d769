-- uses: area_figures, state_regions
SELECT a.* EXCLUDE (hhs_region, state_count), r.hhs_region
FROM area_figures AS a
LEFT JOIN state_regions AS r USING (state)
WHERE state IS NOT NULL
