SELECT
    * REPLACE (padded_id(facility_id) AS facility_id),
    number_in(score) AS mspb_score,
    coalesce(mspb_score > 1, false) AS above_national_median
FROM medicare_spending
