-- uses: table_checks
SELECT * EXCLUDE (dataset, check_no)
FROM table_checks
WHERE dataset = 'hospital_master' AND check_name <> 'file_exists'
ORDER BY check_no
