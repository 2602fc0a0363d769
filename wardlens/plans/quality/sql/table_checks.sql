-- Every check of the three published tables, in reporting order.
-- uses: hospital_master, clean_readmissions, state_summary
WITH documents AS (
    SELECT 'hospital_master' AS dataset, to_json(t) AS document FROM hospital_master AS t
    UNION ALL SELECT 'readmissions_detail', to_json(t) FROM clean_readmissions AS t
    UNION ALL SELECT 'state_summary', to_json(t) FROM state_summary AS t
), cells AS (
    SELECT
        dataset,
        unnest(json_keys(document)) AS name,
        generate_subscripts(json_keys(document), 1) AS place,
        unnest(document ->> '$.*') AS value
    FROM documents
), sizes(dataset, minimum) AS (
    VALUES ('hospital_master', 4000), ('readmissions_detail', 10000), ('state_summary', 50)
), bounds(dataset, place, name, low, high) AS (
    VALUES
        ('hospital_master', 1, 'star_rating', 1, 5),
        ('hospital_master', 2, 'avg_excess_readmission_ratio', 0.5, 2.0),
        ('hospital_master', 3, 'mspb_score', 0.5, 2.0),
        ('hospital_master', 4, 'readmission_rate', 0, 1),
        ('readmissions_detail', 1, 'excess_readmission_ratio', 0.3, 3.0),
        ('readmissions_detail', 2, 'predicted_readmission_rate', 0, 50),
        ('readmissions_detail', 3, 'expected_readmission_rate', 0, 50),
        ('state_summary', 1, 'avg_star_rating', 1, 5),
        ('state_summary', 2, 'pct_penalized', 0, 1),
        ('state_summary', 3, 'avg_mspb_score', 0.5, 2.0)
), gaps AS (
    SELECT dataset, place, name, count(*) FILTER (value IS NULL) / count(*) AS rate
    FROM cells
    GROUP BY ALL
    HAVING rate > 0.3::DOUBLE
), repeats AS (
    SELECT dataset, coalesce(sum(copies) FILTER (copies > 1), 0) AS observed
    FROM (VALUES ('hospital_master', 'facility_id'), ('state_summary', 'state')) AS k(dataset, name)
    LEFT JOIN (SELECT dataset, name, value, count(*) AS copies FROM cells GROUP BY ALL)
        USING (dataset, name)
    GROUP BY dataset
), ranges AS (
    SELECT dataset, b.place, name,
        count(*) FILTER (value::DOUBLE NOT BETWEEN low AND high) AS observed,
        min(value::DOUBLE) AS lowest,
        max(value::DOUBLE) AS highest
    FROM bounds AS b
    LEFT JOIN cells USING (dataset, name)
    GROUP BY ALL
), orphans AS (
    SELECT coalesce(100 * count(*) FILTER (NOT known) / nullif(count(*), 0), 0) AS observed
    FROM (
        SELECT DISTINCT facility_id,
            EXISTS (FROM hospital_master AS m WHERE m.facility_id = r.facility_id) AS known
        FROM clean_readmissions AS r
        WHERE facility_id IS NOT NULL
    )
), checks(dataset, step, place, check_name, status, observed, actual_min, actual_max) AS (
    SELECT dataset, 0, 0, 'file_exists', 'PASS', NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM sizes
    UNION ALL
    SELECT dataset, 1, 0, 'row_count', if(count(document) < minimum, 'FAIL', 'PASS'),
        count(document), NULL, NULL
    FROM sizes LEFT JOIN documents USING (dataset) GROUP BY dataset, minimum
    UNION ALL
    SELECT dataset, 2, place, 'null_rate_' || name, 'WARN', rate, NULL, NULL FROM gaps
    UNION ALL
    SELECT dataset, 2, 0, 'null_rates', 'PASS', NULL, NULL, NULL
    FROM sizes ANTI JOIN gaps USING (dataset)
    UNION ALL
    SELECT dataset, 3, 0, 'duplicates', if(observed > 0, 'WARN', 'PASS'), observed, NULL, NULL
    FROM repeats
    UNION ALL
    SELECT dataset, 4, place, 'range_' || name, if(observed > 0, 'WARN', 'PASS'), observed,
        lowest, highest
    FROM ranges
    UNION ALL
    SELECT 'readmissions_detail', 5, 0, 'ref_integrity_hospital_master',
        if(observed >= 5, 'WARN', 'PASS'), observed, NULL, NULL
    FROM orphans
)
SELECT
    dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY step, place) AS check_no,
    check_name, status, observed, actual_min, actual_max
FROM checks
