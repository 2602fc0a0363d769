-- uses: clean_spending
SELECT mspb_score, count(*) AS row_count, above_national_median FROM clean_spending GROUP BY ALL
