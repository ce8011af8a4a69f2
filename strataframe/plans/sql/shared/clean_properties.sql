-- One complete row per sold property. A dropped column is null.
WITH latest AS (
    SELECT * FROM (${geolocated_sales})
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY transactiondate DESC, logerror NULLS LAST
    ) = 1
), derived AS (
    SELECT id, parcelid, coalesce(basementsqft, 0) AS basementsqft, bathroomcnt, bedroomcnt,
           calculatedfinishedsquarefeet, ${county_name} AS fips,
           coalesce(garagecarcnt, 0) AS garagecarcnt,
           coalesce(garagetotalsqft, 0) AS garagetotalsqft,
           latitude, longitude, lotsizesquarefeet, rawcensustractandblock, regionidzip, yearbuilt,
           structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount,
           censustractandblock, logerror,
           coalesce(airconditioningdesc, 'None') AS airconditioningdesc,
           coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc, propertylandusedesc,
           (${census_digits})[1:1] AS state, (${census_digits})[2:4] AS county,
           (${census_digits})[5:10] AS tract, (${census_digits})[11:14] AS block,
           ${error_band} AS logerror_bin,
           COLUMNS('^(architecturalstyle|buildingclass|story|typeconstruction)')
    FROM latest
), subject AS (
    SELECT CASE WHEN 4 * count(COLUMNS(*)) OVER () >= count(*) OVER () THEN COLUMNS(*) END
    FROM derived
), width AS (
    SELECT count(DISTINCT column_name) AS columns_kept FROM (${cells}) WHERE text IS NOT NULL
)
SELECT COLUMNS(lambda name:
           NOT regexp_matches(name, '^(architecturalstyle|buildingclass|story|typeconstruction)')),
       10 ^ logerror AS error
FROM (SELECT * FROM subject WHERE ${filled_cells} = (FROM width))
