WITH numbers AS (
    SELECT column_name, value
    FROM (${clean_properties})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, lotsizesquarefeet,
        structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount
    ))
    WHERE propertylandusedesc IN ('Single Family Residential', 'Condominium')
)
${outlier_counts}
