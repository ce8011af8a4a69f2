SELECT id, measure, regionidzip, value, lower_fence, upper_fence, abs(excess) AS distance
FROM (
    SELECT *, ${fences}
    FROM (${properties})
    UNPIVOT (value FOR measure IN (
        calculatedfinishedsquarefeet, lotsizesquarefeet, taxvaluedollarcnt, taxamount
    ))
    WINDOW peers AS (PARTITION BY regionidzip, measure)
)
WHERE regionidzip IS NOT NULL AND excess <> 0
