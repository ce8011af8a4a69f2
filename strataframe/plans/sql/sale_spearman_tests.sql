WITH subject AS (
    SELECT calculatedfinishedsquarefeet, logerror, lotsizesquarefeet, taxamount FROM (${sale_pairs})
), paired AS (${cell_pairs})
SELECT * EXCLUDE (slope, intercept) FROM (${rank_tests})
