-- uses: filings
WITH hospitals AS (
    SELECT dataset, facility_id, count(*) AS row_count, max(period_end) AS period_end
    FROM filings
    GROUP BY dataset, facility_id
),
periods AS (
    SELECT DISTINCT ON (dataset) dataset, period_end AS current_period_end
    FROM hospitals
    WHERE period_end IS NOT NULL
    GROUP BY dataset, period_end
    ORDER BY dataset, count(*) DESC, period_end DESC
)
SELECT *, current_period_end - period_end AS days_behind
FROM hospitals
JOIN periods USING (dataset)
WHERE period_end < current_period_end
