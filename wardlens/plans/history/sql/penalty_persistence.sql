-- uses: hospital_years, listed_hospitals
WITH runs AS (
    SELECT *,
        fiscal_year - row_number() OVER (PARTITION BY facility_id, penalized ORDER BY fiscal_year) AS run
    FROM hospital_years
), streaks AS (
    SELECT *, count(*) OVER (PARTITION BY facility_id, penalized, run) AS streak FROM runs
)
SELECT
    facility_id, hospital_name, state,
    count(*) AS years_reported,
    count(*) FILTER (penalized) AS years_penalized,
    max(streak) FILTER (penalized) AS longest_streak,
    min(fiscal_year) FILTER (penalized) AS first_penalized_year,
    max(fiscal_year) FILTER (penalized) AS last_penalized_year
FROM streaks
LEFT JOIN listed_hospitals USING (facility_id)
GROUP BY ALL
HAVING years_penalized >= 2
