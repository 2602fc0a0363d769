-- uses: outcome_rows
SELECT
    facility_id,
    measure_id,
    verdict IS NOT DISTINCT FROM 'worse' AS is_worse,
    if(facility_id IS NULL, NULL, bool_or(is_worse) OVER (PARTITION BY facility_id)) AS is_ever_worse
FROM outcome_rows
