-- uses: clean_hospitals
SELECT
    hospital_type,
    count(*) FILTER (ownership_category = 'For-Profit') / count(*) AS for_profit_share
FROM clean_hospitals
GROUP BY hospital_type
