-- uses: directory_rows
SELECT * EXCLUDE (row_seq) FROM directory_rows
