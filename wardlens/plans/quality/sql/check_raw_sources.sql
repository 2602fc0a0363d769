-- uses: raw_keys, orphan_keys
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, facility_id, measure) AS copies FROM raw_keys
), figures AS (
    SELECT
        dataset,
        count(copies) AS row_count,
        min_rows::BIGINT AS min_rows,
        count(*) FILTER (copies > 1) AS duplicate_rows,
        duplicate_rows / greatest(count(copies), 1) AS duplicate_fraction,
        100 * count(DISTINCT facility_id) FILTER (o.row_count > 0)
            / greatest(count(DISTINCT facility_id), 1) AS orphan_pct
    -- The fewest rows that each raw dataset may have.
    FROM (VALUES
        ('hospital_general_info', 4000),
        ('readmissions', 10000),
        ('timely_effective_care', 50000),
        ('medicare_spending', 3000),
        ('complications_deaths', 10000)
    ) AS expected(dataset, min_rows)
    LEFT JOIN counted USING (dataset)
    LEFT JOIN orphan_keys AS o USING (dataset, facility_id)
    GROUP BY dataset, min_rows
)
SELECT
    *,
    CASE
        WHEN row_count < min_rows THEN 'FAIL'
        WHEN duplicate_fraction > 0.01 OR orphan_pct >= 5 THEN 'WARN'
        ELSE 'PASS'
    END AS status
FROM figures
