-- uses: table_checks
SELECT
    dataset, check_no, check_name, status, observed,
    arg_min(status, list_position(['FAIL', 'WARN', 'PASS'], status))
        OVER (PARTITION BY dataset) AS dataset_status,
    if(bool_or(status = 'FAIL') OVER (), 'FAIL', 'PASS') AS overall_status
FROM table_checks
