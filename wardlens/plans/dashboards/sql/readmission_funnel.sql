-- uses: clean_readmissions
WITH hospitals AS (
    SELECT facility_id, sum(number_of_readmissions) AS observed,
        sum(number_of_discharges * expected_readmission_rate) / 100 AS expected,
        (sqrt(observed / expected) - 1) * 2 * sqrt(expected) AS z
    FROM clean_readmissions
    WHERE facility_id IS NOT NULL AND number_of_discharges > 0
        AND number_of_readmissions BETWEEN 0 AND number_of_discharges
        AND expected_readmission_rate > 0 AND expected_readmission_rate <= 50
    GROUP BY facility_id
),
trimmed AS (
    SELECT *,
        least(greatest(z, quantile_cont(z, 0.1) OVER ()), quantile_cont(z, 0.9) OVER ()) AS tamed
    FROM hospitals
)
SELECT facility_id, observed, expected,
    z / sqrt(greatest(avg(tamed * tamed) OVER (), 1)) AS z_score,
    CASE WHEN abs(z_score) <= 1.96 THEN 'as expected'
        ELSE if(abs(z_score) > 3.09, 'far ', '') || if(z_score > 0, 'above', 'below')
    END AS band
FROM trimmed
