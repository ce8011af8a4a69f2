basementsqft, calculatedfinishedsquarefeet, garagetotalsqft, lotsizesquarefeet,
structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount
