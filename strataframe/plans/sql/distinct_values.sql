SELECT DISTINCT column_name, value
FROM (${property_cells})
WHERE column_name IN (
    'basementsqft', 'bathroomcnt', 'bedroomcnt', 'garagecarcnt', 'garagetotalsqft', 'unitcnt',
    'yearbuilt'
)
