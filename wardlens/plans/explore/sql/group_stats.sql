-- uses: outcome_rows
SELECT measure_id, count(rate) AS rates, sum(cases) AS cases,
    avg(rate) AS avg_rate, min(rate) AS min_rate, max(rate) AS max_rate
FROM outcome_rows
GROUP BY measure_id
