WITH parsed AS (
    SELECT * REPLACE (
        padded_id(facility_id) AS facility_id,
        number_in(number_of_discharges) AS number_of_discharges,
        number_in(number_of_readmissions) AS number_of_readmissions,
        number_in(excess_readmission_ratio) AS excess_readmission_ratio,
        number_in(predicted_readmission_rate) AS predicted_readmission_rate,
        number_in(expected_readmission_rate) AS expected_readmission_rate
    )
    FROM readmissions
)
SELECT
    *,
    coalesce(excess_readmission_ratio > 1, false) AS has_excess_readmissions,
    CASE WHEN facility_id IS NOT NULL
        THEN bool_or(has_excess_readmissions) OVER (PARTITION BY facility_id)
    END AS is_penalized
FROM parsed
