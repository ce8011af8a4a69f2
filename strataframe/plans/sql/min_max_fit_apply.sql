WITH flagged AS (
    SELECT id,
           parcelid IN (SELECT parcelid FROM predictions_2017 WHERE year(transactiondate) = 2017)
               AS fitted,
           bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet,
           taxvaluedollarcnt
    FROM (${properties})
)
SELECT id, fitted,
       (COLUMNS('cnt|feet') - min(if(fitted, COLUMNS('cnt|feet'), NULL)) OVER ())
       / coalesce(nullif(
           max(if(fitted, COLUMNS('cnt|feet'), NULL)) OVER ()
           - min(if(fitted, COLUMNS('cnt|feet'), NULL)) OVER (), 0
       ), 1)
FROM flagged
