-- uses: table_checks
SELECT * EXCLUDE (dataset, check_no)
FROM table_checks
WHERE dataset = 'state_summary' AND check_name <> 'file_exists'
ORDER BY check_no
