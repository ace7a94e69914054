-- Each country's sales regions and the state codes they cover.
SELECT country, unnest(states) AS state, region
FROM (VALUES
    ('India', 'West India', ['MH', 'GJ', 'RJ']), ('India', 'South India', ['KA', 'TN', 'TS', 'AP', 'KL']),
    ('India', 'North India', ['UP', 'WB', 'DL']),
    ('Australia', 'SouthEast', ['VIC']), ('Australia', 'West', ['WA']), ('Australia', 'East', ['NSW']),
    ('Australia', 'NorthEast', ['QLD']),
    ('United Kingdom', 'England', ['ENG']), ('United Kingdom', 'Wales', ['WLS']),
    ('United Kingdom', 'Northern Ireland', ['NIR']), ('United Kingdom', 'Scotland', ['SCT']),
    ('United States', 'NorthEast', ['MA', 'NJ', 'NY']), ('United States', 'South', ['FL', 'TX']),
    ('United States', 'West', ['CA']),
    ('United Arab Emirates', 'Abu Dhabi', ['AUH']), ('United Arab Emirates', 'Dubai', ['DU']),
    ('United Arab Emirates', 'Sharjah', ['SHJ']),
    ('Singapore', 'Singapore', ['SG']),
    ('Canada', 'West', ['BC', 'AB']), ('Canada', 'East', ['ON', 'QC', 'NS']), ('Canada', 'Other', ['IL'])
) AS listed (country, region, states)
