SELECT * FROM (${sales})
QUALIFY row_number() OVER (
    PARTITION BY parcelid
    ORDER BY loaddate NULLS LAST, transactiondate NULLS LAST, logerror NULLS LAST
) = 1
