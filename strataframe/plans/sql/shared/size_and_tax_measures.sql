bathroomcnt, bedroomcnt, calculatedbathnbr, calculatedfinishedsquarefeet, finishedsquarefeet12,
lotsizesquarefeet, unitcnt, structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt,
taxamount
