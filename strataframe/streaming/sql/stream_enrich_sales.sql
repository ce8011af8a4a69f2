SELECT id, parcelid, logerror, transactiondate, bedroomcnt, bathroomcnt,
       calculatedfinishedsquarefeet,
       taxvaluedollarcnt, yearbuilt, fips, lotsizesquarefeet, regionidzip, heatingorsystemdesc
FROM (${sale_pairs})
WHERE propertylandusetypeid = 261 AND year(transactiondate) = 2017
