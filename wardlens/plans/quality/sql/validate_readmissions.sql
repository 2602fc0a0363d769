-- uses: table_checks
SELECT * EXCLUDE (dataset, check_no)
FROM table_checks
WHERE dataset = 'readmissions_detail' AND check_name <> 'file_exists'
ORDER BY check_no
