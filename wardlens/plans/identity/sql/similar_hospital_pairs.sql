-- Compares every two hospitals of a ZIP code, which only small data allows.
-- uses: listed_hospitals
WITH named AS (
    SELECT facility_id, hospital_name, state,
        repeat('0', greatest(5 - length(zip_code), 0)) || zip_code AS zip,
        upper(regexp_replace(hospital_name, '[^A-Za-z0-9]', '', 'g')) AS form
    FROM listed_hospitals
    WHERE form <> ''
)
SELECT
    a.facility_id AS facility_id_a,
    b.facility_id AS facility_id_b,
    a.hospital_name AS name_a,
    b.hospital_name AS name_b,
    levenshtein(a.form, b.form) AS edit_distance
FROM named AS a
JOIN named AS b USING (state, zip)
WHERE a.facility_id < b.facility_id AND edit_distance <= 2
