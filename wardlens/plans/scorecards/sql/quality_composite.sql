-- uses: listed_master, key_measure_scorecard
WITH merits AS (
    SELECT
        facility_id,
        unnest(range(7)) AS component,
        unnest([
            star_rating, head_ct_pct, staff_vaccination_pct, sepsis_bundle_pct,
            -avg_excess_readmission_ratio, -ed_wait_minutes, -left_unseen_pct
        ]) AS merit
    FROM listed_master
    LEFT JOIN key_measure_scorecard USING (facility_id)
), standings AS (
    SELECT facility_id,
        (rank() OVER rising - 1 + count(*) OVER rising) / 2
            / count(*) OVER (PARTITION BY component) AS standing
    FROM merits
    WHERE merit IS NOT NULL
    WINDOW rising AS (PARTITION BY component ORDER BY merit)
)
SELECT facility_id, count(standing) AS components, 100 * avg(standing) AS composite_score
FROM listed_master
LEFT JOIN standings USING (facility_id)
GROUP BY facility_id
