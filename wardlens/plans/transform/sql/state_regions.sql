-- The federal health region of each state code.
SELECT 'Region ' || n AS hhs_region, unnest(string_split(codes, ' ')) AS state
FROM (VALUES
    (1, 'CT MA ME NH RI VT'),
    (2, 'NJ NY PR VI'),
    (3, 'DC DE MD PA VA WV'),
    (4, 'AL FL GA KY MS NC SC TN'),
    (5, 'IL IN MI MN OH WI'),
    (6, 'AR LA NM OK TX'),
    (7, 'IA KS MO NE'),
    (8, 'CO MT ND SD UT WY'),
    (9, 'AS AZ CA GU HI NV'),
    (10, 'AK ID OR WA')
) AS regions(n, codes)
