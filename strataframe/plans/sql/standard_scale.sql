WITH features AS (
    SELECT id, lotsizesquarefeet / nullif(calculatedfinishedsquarefeet, 0) AS lot_by_sqft,
           coalesce(basementsqft, 0) + coalesce(garagetotalsqft, 0) AS basement_plus_garage,
           taxamount
    FROM (${properties})
)
SELECT * EXCLUDE (taxamount),
       (COLUMNS(* EXCLUDE (id)) - avg(COLUMNS(* EXCLUDE (id))) OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (id))) OVER (), 0), 1) AS "\0_z"
FROM features
