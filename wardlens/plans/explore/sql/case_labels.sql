SELECT measure_name, count(*) AS row_count, condition
FROM readmissions
LEFT JOIN (VALUES
    ('AMI', 'Heart attack'),
    ('CABG', 'Bypass surgery'),
    ('COPD', 'Chronic lung disease'),
    ('HF', 'Heart failure'),
    ('PN', 'Pneumonia'),
    ('THA/TKA', 'Hip or knee replacement')
) AS names(measure_name, condition) USING (measure_name)
GROUP BY ALL
