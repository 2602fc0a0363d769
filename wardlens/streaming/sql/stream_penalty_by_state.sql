-- uses: hospital_years, listed_hospitals
SELECT
    fiscal_year,
    state,
    count(*) AS total_hospitals,
    count(*) FILTER (penalized) AS penalized_count,
    100 * avg(penalized::INT) AS penalty_rate_pct
FROM hospital_years
JOIN listed_hospitals USING (facility_id)
GROUP BY ALL
