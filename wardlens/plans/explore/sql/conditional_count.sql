SELECT
    measure_id,
    count(*) AS row_count,
    count(*) FILTER (score = 'Not Available') AS suppressed_rows
FROM timely_effective_care
GROUP BY measure_id
