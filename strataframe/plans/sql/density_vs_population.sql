WITH observations AS (
    SELECT 'error' AS family, level, logerror AS value
    FROM (
        SELECT logerror,
               unnest([
                   'all',
                   if(propertylandusedesc = 'Condominium', 'Condominium', NULL),
                   if((${census_digits})[2:4] = '059', '059', NULL)
               ]) AS level
        FROM (${sale_pairs})
    )
    WHERE level IS NOT NULL AND logerror IS NOT NULL
)
SELECT level AS curve, point, n, mean, bandwidth, x, density FROM (${densities})
