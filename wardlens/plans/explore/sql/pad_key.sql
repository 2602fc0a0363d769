SELECT facility_id, count(*) AS row_count, padded_id(facility_id) AS padded_id
FROM readmissions
GROUP BY facility_id
