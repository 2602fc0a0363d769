-- uses: hospital_years
SELECT this.fiscal_year,
    count(*) AS hospitals,
    count(*) FILTER (earlier.penalized AND this.penalized) AS still_penalized,
    count(*) FILTER (earlier.penalized AND NOT this.penalized) AS cleared,
    count(*) FILTER (NOT earlier.penalized AND this.penalized) AS newly_penalized,
    count(*) FILTER (NOT earlier.penalized AND NOT this.penalized) AS still_clear,
    still_penalized / nullif(still_penalized + cleared, 0) AS repeat_share,
    newly_penalized / nullif(newly_penalized + still_clear, 0) AS entry_share
FROM hospital_years AS this
JOIN hospital_years AS earlier
    ON earlier.facility_id = this.facility_id AND earlier.fiscal_year = this.fiscal_year - 1
GROUP BY this.fiscal_year
