-- uses: scored_care
SELECT
    facility_id, state, measure_id, score_numeric,
    percent_rank() OVER (PARTITION BY measure_id ORDER BY score_numeric) AS national_pct_rank,
    CASE WHEN state IS NOT NULL
        THEN percent_rank() OVER (PARTITION BY measure_id, state ORDER BY score_numeric)
    END AS state_pct_rank
FROM scored_care
