WITH figures AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, measure) AS all_rows,
        list_distinct([
            trim(piece, ' ') FOR piece IN string_split(footnote, ',')
            IF regexp_full_match(piece, ' *[0-9]+ *')
        ]) AS codes
    FROM (
        SELECT 'readmissions', facility_id, measure_name, excess_readmission_ratio, footnote
        FROM readmissions
        UNION ALL
        SELECT 'timely_effective_care', facility_id, measure_id, score, footnote
        FROM timely_effective_care
        UNION ALL
        SELECT 'medicare_spending', facility_id, 'MSPB', score, footnote FROM medicare_spending
        UNION ALL
        SELECT 'complications_deaths', facility_id, measure_id, score, footnote
        FROM complications_deaths
    ) AS f(dataset, facility_id, measure, figure, footnote)
), explained AS (
    SELECT *, unnest(
        CASE WHEN len(codes) > 0 THEN codes WHEN trim(footnote, ' ') <> '' THEN ['other'] ELSE ['none'] END
    ) AS reason
    FROM figures
    WHERE figure = 'Not Available'
)
SELECT
    dataset, measure, reason,
    count(*) AS suppressed_rows,
    count(DISTINCT padded_id(facility_id)) AS hospitals,
    count(*) / min(all_rows) AS share_of_rows
FROM explained
GROUP BY dataset, measure, reason
