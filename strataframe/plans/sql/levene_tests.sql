WITH observations AS (
    SELECT 'land use' AS family, propertylandusetypeid AS level, logerror AS value
    FROM (${sale_pairs}) WHERE level IS NOT NULL AND value IS NOT NULL
), levels AS (${observed_levels}),
tested AS (
    SELECT *, ${p_value} AS p_value
    FROM (SELECT *, sqrt(w) AS t, levene_df AS df FROM (${level_pairs}))
)
SELECT level_a, level_b, n_a, n_b, median_a, median_b, w, p_value, p_value > 0.05 AS equal_variance
FROM tested
