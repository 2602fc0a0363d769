-- uses: hospital_master
SELECT star_rating, count(*) AS row_count, quality_tier FROM hospital_master GROUP BY ALL
