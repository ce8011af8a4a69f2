WITH observations AS (
    SELECT family, CAST(level AS DOUBLE) AS level, logerror AS value
    FROM (SELECT *, ${decade_end} AS decade FROM (${sale_pairs}))
    UNPIVOT (level FOR family IN (
        bathroomcnt, bedroomcnt, airconditioningtypeid, heatingorsystemtypeid,
        propertylandusetypeid, fips, decade
    ))
    WHERE logerror IS NOT NULL
), levels AS (${observed_levels})
SELECT * RENAME (family AS category) FROM (${chosen_tests})
