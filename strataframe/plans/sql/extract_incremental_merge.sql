SELECT id, logerror, parcelid, transactiondate, latitude, longitude, regionidzip,
       propertylandusetypeid, calculatedfinishedsquarefeet, taxvaluedollarcnt
FROM (${geolocated_sales})
