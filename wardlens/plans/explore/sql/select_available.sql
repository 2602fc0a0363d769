-- uses: clean_readmissions
SELECT DISTINCT facility_id, hospital_name, state FROM clean_readmissions
