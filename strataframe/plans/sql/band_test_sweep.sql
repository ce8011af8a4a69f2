WITH cells AS (
    SELECT family, level, value
    FROM (SELECT *, ${error_band} AS level FROM (${filled_pairs}))
    UNPIVOT INCLUDE NULLS (value FOR family IN (logerror, ${continuous_measures}))
), observations AS (
    SELECT * FROM cells WHERE value IS NOT NULL
), levels AS (
    SELECT family, unnest(['<-1sig', '-1sig~1sig', '>1sig']) AS level, unnest([1, 2, 3]) AS place
    FROM (SELECT DISTINCT family FROM cells)
)
SELECT * RENAME (family AS measure) FROM (${chosen_tests})
