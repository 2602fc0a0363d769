-- uses: listed_hospitals
WITH filed(dataset, raw_id, hospital_name, state) AS (
    SELECT 'readmissions', facility_id, hospital_name, state FROM readmissions
    UNION ALL
    SELECT 'timely_effective_care', facility_id, hospital_name, state FROM timely_effective_care
    UNION ALL
    SELECT 'medicare_spending', facility_id, hospital_name, state FROM medicare_spending
    UNION ALL
    SELECT 'complications_deaths', facility_id, hospital_name, state FROM complications_deaths
), compared AS (
    SELECT
        dataset,
        facility_id,
        unnest(['hospital_name', 'state']) AS column_name,
        unnest([f.hospital_name, f.state]) AS source_value,
        unnest([h.hospital_name, h.state]) AS directory_value
    FROM filed AS f
    JOIN listed_hospitals AS h ON facility_id = padded_id(raw_id)
)
SELECT *, count(*) AS row_count
FROM compared
WHERE regexp_extract_all(lower(source_value), '[^ ]+')
    <> regexp_extract_all(lower(directory_value), '[^ ]+')
GROUP BY ALL
