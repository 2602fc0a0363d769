WITH records AS (
    SELECT DISTINCT padded_id(r.facility_id) AS hospital, fiscal_year, measure_name, record_id,
        coalesce(number_in(excess_readmission_ratio) > 1, false) AS excess
    FROM readmission_releases AS r
    WHERE r.facility_id IS NOT NULL AND measure_name IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (result ORDER BY record_id) AS issue, count(*) OVER result AS issues
    FROM records
    WINDOW result AS (PARTITION BY hospital, fiscal_year, measure_name)
),
hospitals AS (
    SELECT fiscal_year, count(*) FILTER (issue = 2) AS corrected,
        bool_or(excess AND issue = 1) AS at_first, bool_or(excess AND issue = issues) AS at_last
    FROM numbered
    GROUP BY hospital, fiscal_year
)
SELECT fiscal_year,
    count(*) AS hospitals,
    count(*) FILTER (corrected > 0) AS hospitals_corrected,
    sum(corrected)::BIGINT AS results_corrected,
    count(*) FILTER (at_first > at_last) AS penalties_lifted,
    count(*) FILTER (at_first < at_last) AS penalties_imposed
FROM hospitals
GROUP BY fiscal_year
