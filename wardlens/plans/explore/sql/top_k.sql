-- uses: sort_rows
SELECT * FROM sort_rows ORDER BY total_discharges DESC, facility_id LIMIT 25
