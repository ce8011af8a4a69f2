WITH observations AS (
    SELECT family, species AS level, value
    FROM (${flowers})
    UNPIVOT (value FOR family IN (sepal_length, sepal_width, petal_length, petal_width))
    WHERE species IS NOT NULL
), levels AS (${observed_levels}),
tested AS (
    SELECT *, ${p_value} AS p_value
    FROM (SELECT *, student_t AS t, student_df AS df FROM (${level_pairs}))
)
SELECT family AS measure, level_a, level_b, n_a, n_b, mean_a, mean_b, t, df, p_value,
       p_value <= 0.05 AS reject
FROM tested
