-- uses: standing_listings
WITH steps AS (
    SELECT release_date AS newer, lag(release_date) OVER (ORDER BY release_date) AS older
    FROM (SELECT DISTINCT release_date FROM hospital_releases)
    QUALIFY older IS NOT NULL
)
SELECT
    newer AS release_date,
    facility_id,
    older AS previous_release_date,
    CASE WHEN o.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(
        ',',
        if(n.hospital_name IS DISTINCT FROM o.hospital_name, 'hospital_name', NULL),
        if(n.state IS DISTINCT FROM o.state, 'state', NULL),
        if(n.hospital_type IS DISTINCT FROM o.hospital_type, 'hospital_type', NULL),
        if(n.hospital_ownership IS DISTINCT FROM o.hospital_ownership, 'hospital_ownership', NULL),
        if(n.has_emergency IS DISTINCT FROM o.has_emergency, 'has_emergency', NULL),
        if(n.star_rating IS DISTINCT FROM o.star_rating, 'star_rating', NULL)
    ) END AS changed_columns
FROM (FROM steps JOIN standing_listings ON release_date = newer) AS n
FULL JOIN (FROM steps JOIN standing_listings ON release_date = older) AS o
    USING (newer, older, facility_id)
WHERE n.attributes IS DISTINCT FROM o.attributes
