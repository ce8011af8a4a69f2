WITH observations AS (
    SELECT 'zip' AS family, regionidzip AS level, logerror AS value
    FROM (${sale_pairs}) WHERE level IS NOT NULL AND value IS NOT NULL
), levels AS (${observed_levels}),
tested AS (
    SELECT *, ${p_value} AS p_value
    FROM (SELECT *, welch_t AS t, welch_df AS df FROM (${level_pairs}))
)
SELECT level_a AS zip_a, level_b AS zip_b, n_a, n_b, mean_a, mean_b, t, df, p_value,
       p_value <= 0.05 AS reject
FROM tested
