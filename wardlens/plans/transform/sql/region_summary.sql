-- uses: area_figures
SELECT * EXCLUDE (state) FROM area_figures WHERE hhs_region IS NOT NULL
