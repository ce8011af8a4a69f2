CAST(CAST(trunc(censustractandblock) AS HUGEINT) AS VARCHAR)
