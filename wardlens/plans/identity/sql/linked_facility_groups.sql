-- Follows every chain to its end, which only small data allows.
-- uses: clean_hospitals
WITH RECURSIVE cleaned AS (
    SELECT facility_id,
        regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits,
        nullif(upper(regexp_replace(address, '[^A-Za-z0-9]', '', 'g')), '') AS street,
        repeat('0', greatest(5 - length(zip_code), 0)) || zip_code AS zip
    FROM clean_hospitals
    WHERE facility_id IS NOT NULL
), contacts AS (
    SELECT facility_id, digits AS contact FROM cleaned
    WHERE length(digits) = 10 AND digits <> '0000000000'
    UNION
    SELECT facility_id, street || '@' || zip FROM cleaned
), links AS (
    SELECT DISTINCT a.facility_id AS here, b.facility_id AS there
    FROM contacts AS a JOIN contacts AS b USING (contact)
), reach(facility_id, reached) AS (
    SELECT facility_id, facility_id FROM cleaned
    UNION
    SELECT facility_id, there FROM reach JOIN links ON here = reached
)
SELECT facility_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY facility_id
