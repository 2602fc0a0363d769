-- uses: standing_listings
WITH releases AS (
    SELECT release_date, count(*) AS hospitals, avg(star_rating) AS avg_star_rating,
        lag(release_date) OVER (ORDER BY release_date) AS older
    FROM standing_listings
    GROUP BY release_date
), moves AS (
    SELECT r.release_date,
        count(*) FILTER (n.star_rating > o.star_rating) AS upgraded,
        count(*) FILTER (n.star_rating < o.star_rating) AS downgraded
    FROM releases AS r
    JOIN standing_listings AS n ON n.release_date = r.release_date
    LEFT JOIN standing_listings AS o ON o.release_date = older AND o.facility_id = n.facility_id
    WHERE older IS NOT NULL
    GROUP BY ALL
), classes AS (
    SELECT n.release_date, abs(
        count(*) FILTER (s.release_date = n.release_date) / n.hospitals
        - count(*) FILTER (s.release_date = o.release_date) / o.hospitals
    ) AS difference
    FROM releases AS n
    JOIN releases AS o ON o.release_date = n.older
    JOIN standing_listings AS s ON s.release_date IN (n.release_date, o.release_date)
    GROUP BY n.release_date, n.hospitals, o.hospitals, star_rating
)
SELECT * EXCLUDE (older)
FROM releases
LEFT JOIN moves USING (release_date)
LEFT JOIN (SELECT release_date, sum(difference) / 2 AS distribution_shift FROM classes GROUP BY ALL)
    USING (release_date)
