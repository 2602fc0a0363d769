-- Joining each table to a single row keeps the columns of an empty one.
WITH documents(dataset, document) AS (
    SELECT 'hospital_general_info', to_json(t)
    FROM (FROM (SELECT 1 AS seed) LEFT JOIN (SELECT *, 1 AS n FROM hospital_general_info) ON true) AS t
    UNION ALL SELECT 'readmissions', to_json(t)
    FROM (FROM (SELECT 1 AS seed) LEFT JOIN (SELECT *, 1 AS n FROM readmissions) ON true) AS t
    UNION ALL SELECT 'timely_effective_care', to_json(t)
    FROM (FROM (SELECT 1 AS seed) LEFT JOIN (SELECT *, 1 AS n FROM timely_effective_care) ON true) AS t
    UNION ALL SELECT 'medicare_spending', to_json(t)
    FROM (FROM (SELECT 1 AS seed) LEFT JOIN (SELECT *, 1 AS n FROM medicare_spending) ON true) AS t
    UNION ALL SELECT 'complications_deaths', to_json(t)
    FROM (FROM (SELECT 1 AS seed) LEFT JOIN (SELECT *, 1 AS n FROM complications_deaths) ON true) AS t
), counts AS (
    SELECT dataset, column_name, value, count(n) AS n
    FROM (
        SELECT dataset, document ->> 'n' AS n,
            unnest(json_keys(document)) AS column_name, unnest(document ->> '$.*') AS value
        FROM documents
    )
    WHERE column_name NOT IN ('seed', 'n', 'row_seq')
    GROUP BY ALL
)
SELECT
    dataset,
    column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
    sum(if(value = 'Not Available', n, 0))::BIGINT AS suppressed_count,
    count(value) AS distinct_count,
    max(length(value)) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    10 * (null_count + suppressed_count) > 3 * row_count AS over_threshold
FROM counts
GROUP BY dataset, column_name
