-- uses: master_rows
SELECT * EXCLUDE (row_seq) FROM master_rows
