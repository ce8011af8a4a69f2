SELECT column_name,
       CASE max(type) WHEN 'VARCHAR' THEN 'text' WHEN 'DOUBLE' THEN 'float'
            ELSE 'integer' END AS kind,
       CASE WHEN column_name = 'id' THEN 'key'
            WHEN kind = 'text' OR column_name IN (
                'parcelid', 'bathroomcnt', 'bedroomcnt', 'fips', 'garagecarcnt', 'latitude',
                'longitude', 'rawcensustractandblock', 'regionidzip', 'yearbuilt',
                'censustractandblock'
            ) THEN 'discrete'
            ELSE 'continuous' END AS role,
       count(text) AS non_null,
       count(*) AS row_count
FROM (${property_cells})
GROUP BY column_name
