-- uses: hospital_years, standing_listings, owner_categories
SELECT
    fiscal_year,
    coalesce(c.ownership_category, 'Unknown') AS ownership_category,
    count(*) AS hospitals,
    count(*) FILTER (penalized) AS penalized_count,
    avg(penalized::INT) AS penalized_share
FROM hospital_years AS y
ASOF LEFT JOIN standing_listings AS l ON y.facility_id = l.facility_id AND issue_day >= release_date
LEFT JOIN owner_categories AS c USING (hospital_ownership)
GROUP BY ALL
