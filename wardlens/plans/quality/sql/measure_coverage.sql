-- uses: filings, listed_hospitals
SELECT dataset, measure, hospital_type, hospitals_listed,
    count(DISTINCT facility_id) AS hospitals_filing,
    count(DISTINCT facility_id) FILTER (value IS NOT NULL) AS hospitals_scored,
    hospitals_scored / hospitals_listed AS scored_share
FROM filings
JOIN (
    SELECT facility_id, hospital_type, count(*) OVER (PARTITION BY hospital_type) AS hospitals_listed
    FROM listed_hospitals
) USING (facility_id)
WHERE measure IS NOT NULL
GROUP BY dataset, measure, hospital_type, hospitals_listed
