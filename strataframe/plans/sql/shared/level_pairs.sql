-- Both t-tests and Levene's test for every two "levels" (family, level, place) of a family, from
-- "observations" (family, level, value).
WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY family, level) AS middle FROM observations
), figures AS (
    SELECT family, level, place, count(value) AS n, avg(value) AS mean, max(middle) AS median,
           if(min(value) < max(value), var_samp(value), 0) AS variance,
           avg(abs(value - middle)) AS spread,
           if(count(DISTINCT value) = 1 OR count(DISTINCT value) = 2 AND bool_and(value <> middle),
              0, var_samp(abs(value - middle))) AS spread_variance
    FROM levels LEFT JOIN centred USING (family, level)
    GROUP BY family, level, place
)
SELECT family, a.level AS level_a, b.level AS level_b, a.n AS n_a, b.n AS n_b,
       a.mean AS mean_a, b.mean AS mean_b, a.median AS median_a, b.median AS median_b,
       a.n > 1 AND b.n > 1 AS enough,
       if(enough AND a.variance + b.variance > 0, CAST(a.n + b.n - 2 AS DOUBLE), NULL)
           AS student_df,
       (a.mean - b.mean) / sqrt(
           ((a.n - 1) * a.variance + (b.n - 1) * b.variance) / student_df * (1 / a.n + 1 / b.n)
       ) AS student_t,
       if(student_df IS NULL, NULL, a.variance / a.n + b.variance / b.n) AS error,
       (a.mean - b.mean) / sqrt(error) AS welch_t,
       error ^ 2 / ((a.variance / a.n) ^ 2 / (a.n - 1) + (b.variance / b.n) ^ 2 / (b.n - 1))
           AS welch_df,
       if(enough AND a.spread_variance + b.spread_variance > 0, a.n + b.n - 2, NULL) AS levene_df,
       (a.spread - b.spread) ^ 2 / (1 / a.n + 1 / b.n) * levene_df
           / ((a.n - 1) * a.spread_variance + (b.n - 1) * b.spread_variance) AS w
FROM figures a JOIN figures b USING (family)
WHERE a.place < b.place
