SELECT
    t.* REPLACE (padded_id(facility_id) AS facility_id),
    number_in(score) AS score_numeric,
    measure_description,
    measure_description IS NOT NULL AS is_key_measure
FROM timely_effective_care AS t
-- The key care measures and their display names.
LEFT JOIN (VALUES
    ('OP_18b', 'ED Wait Time (median minutes)'),
    ('OP_22', 'ED Left Without Being Seen (%)'),
    ('OP_23', 'ED Head CT Results Within 45 Minutes (%)'),
    ('IMM_3', 'Healthcare Workers Influenza Vaccination (%)'),
    ('SEP_1', 'Sepsis Bundle Compliance (%)'),
    ('EDV', 'Emergency Department Volume')
) AS named(code, measure_description) ON code = measure_id
