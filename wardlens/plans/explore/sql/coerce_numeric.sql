SELECT score, count(*) AS row_count, number_in(score) AS score_numeric
FROM timely_effective_care
GROUP BY score
