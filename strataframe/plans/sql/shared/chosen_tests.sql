-- The t-test that Levene's test chooses for each pair of levels.
SELECT family, level_a, level_b, n_a, n_b, mean_a, mean_b, levene_p, test, t, df,
       p_value, p_value <= 0.05 AS reject
FROM (
    SELECT *, ${p_value} AS p_value
    FROM (
        SELECT *,
               CASE WHEN levene_p > 0.05 THEN 'student' WHEN enough THEN 'welch' END AS test,
               if(test = 'student', student_t, welch_t) AS t,
               if(test = 'student', student_df, welch_df) AS df
        FROM (
            SELECT * EXCLUDE (t, df), ${p_value} AS levene_p
            FROM (SELECT *, sqrt(w) AS t, levene_df AS df FROM (${level_pairs}))
        )
    )
)
