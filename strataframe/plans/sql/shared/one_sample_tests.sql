-- Each row of "subgroups" (n, mean, std, overall_mean) with its test against the overall mean.
SELECT *, p_value <= 0.05 AS reject
FROM (
    SELECT * EXCLUDE (df), ${p_value} AS p_value
    FROM (
        SELECT *, (mean - overall_mean) / nullif(std, 0) * sqrt(n) AS t, nullif(n - 1, 0) AS df
        FROM subgroups
    )
)
