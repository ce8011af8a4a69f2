SELECT bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt, yearbuilt, fips,
       lotsizesquarefeet, regionidzip
FROM (${sale_pairs})
WHERE propertylandusetypeid = 261 AND year(transactiondate) = 2017
