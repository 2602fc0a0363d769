-- The first master row of each hospital.
-- uses: master_rows
SELECT *
FROM master_rows
WHERE facility_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY row_seq) = 1
