-- The category of each ownership description.
SELECT *
FROM (VALUES
    ('Government - Federal', 'Government'),
    ('Government - Hospital District or Authority', 'Government'),
    ('Government - Local', 'Government'),
    ('Government - State', 'Government'),
    ('Voluntary non-profit - Church', 'Non-Profit'),
    ('Voluntary non-profit - Other', 'Non-Profit'),
    ('Voluntary non-profit - Private', 'Non-Profit'),
    ('Proprietary', 'For-Profit'),
    ('Tribal', 'Tribal'),
    ('Physician', 'Physician-Owned')
) AS owners(hospital_ownership, ownership_category)
