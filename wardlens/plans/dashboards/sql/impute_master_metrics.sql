-- uses: listed_master
WITH figures AS (
    SELECT facility_id, state, hospital_type AS kind,
        unnest(['star', 'ratio', 'mspb']) AS metric,
        unnest([star_rating, avg_excess_readmission_ratio, mspb_score]) AS own
    FROM listed_master
), medians AS (
    SELECT
        *,
        median(own) FILTER (state IS NOT NULL AND kind IS NOT NULL)
            OVER (PARTITION BY metric, state, kind) AS nearby,
        median(own) FILTER (kind IS NOT NULL) OVER (PARTITION BY metric, kind) AS alike,
        median(own) OVER (PARTITION BY metric) AS anywhere
    FROM figures
), filled AS (
    SELECT facility_id, metric, coalesce(own, nearby, alike, anywhere) AS value,
        CASE
            WHEN own IS NOT NULL THEN 'reported'
            WHEN nearby IS NOT NULL THEN 'state_type'
            WHEN alike IS NOT NULL THEN 'type'
            WHEN anywhere IS NOT NULL THEN 'national'
            ELSE 'none'
        END AS origin
    FROM medians
)
SELECT
    facility_id,
    max(value) FILTER (metric = 'star') AS star_rating,
    max(origin) FILTER (metric = 'star') AS star_source,
    max(value) FILTER (metric = 'ratio') AS avg_excess_readmission_ratio,
    max(origin) FILTER (metric = 'ratio') AS ratio_source,
    max(value) FILTER (metric = 'mspb') AS mspb_score,
    max(origin) FILTER (metric = 'mspb') AS mspb_source
FROM filled
GROUP BY facility_id
