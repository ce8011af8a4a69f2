-- Sale pairs in which an absent basement, garage, cooling or heating is spelled out.
SELECT * REPLACE (
    coalesce(basementsqft, 0) AS basementsqft,
    coalesce(garagetotalsqft, 0) AS garagetotalsqft,
    coalesce(airconditioningdesc, 'None') AS airconditioningdesc,
    coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc
)
FROM (${sale_pairs})
