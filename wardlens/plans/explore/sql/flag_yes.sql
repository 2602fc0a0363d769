SELECT
    emergency_services,
    count(*) AS row_count,
    lower(emergency_services) IS NOT DISTINCT FROM 'yes' AS has_emergency
FROM hospital_general_info
GROUP BY emergency_services
