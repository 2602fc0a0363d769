-- The first directory row of each hospital.
-- uses: directory_rows
SELECT *
FROM directory_rows
WHERE facility_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY row_seq) = 1
