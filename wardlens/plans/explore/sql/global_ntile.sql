-- uses: sort_rows
SELECT *, ntile(4) OVER (ORDER BY total_discharges DESC, facility_id) AS size_quartile FROM sort_rows
