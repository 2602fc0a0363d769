-- uses: state_regions, owner_categories
WITH known(column_name, code) AS (
    SELECT 'state', state FROM state_regions
    UNION ALL SELECT 'hospital_ownership', hospital_ownership FROM owner_categories
), used AS (
    SELECT name AS column_name, value AS raw_value, count(*) AS row_count
    FROM (UNPIVOT hospital_general_info ON state, hospital_ownership)
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT code FROM known AS k
        WHERE k.column_name = u.column_name
            AND lower(code) = lower(trim(raw_value, ' '))
            AND strlen(raw_value) = length(raw_value)
    ) AS suggested_value
FROM used AS u
WHERE NOT EXISTS (FROM known AS k WHERE k.column_name = u.column_name AND code = raw_value)
