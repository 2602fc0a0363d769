-- uses: listed_master
SELECT
    facility_id, state, hospital_type, mspb_score,
    if(state IS NULL, NULL, mspb_score)
        / nullif(median(mspb_score) OVER (PARTITION BY state), 0) AS state_cost_index,
    if(hospital_type IS NULL, NULL, mspb_score)
        / nullif(median(mspb_score) OVER (PARTITION BY hospital_type), 0) AS type_cost_index
FROM listed_master
WHERE mspb_score IS NOT NULL
