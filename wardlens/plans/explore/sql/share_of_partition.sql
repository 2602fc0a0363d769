SELECT DISTINCT
    state,
    hospital_type,
    count(*) OVER (PARTITION BY state, hospital_type) AS row_count,
    count(*) OVER (PARTITION BY state) AS partition_count,
    100 * row_count / partition_count AS pct_of_state
FROM hospital_general_info
