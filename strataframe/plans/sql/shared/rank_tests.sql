-- Spearman's test and the fitted line for each pair in "paired" (column_a, column_b, a, b).
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY column_a, column_b ORDER BY a)
               + (count(*) OVER (PARTITION BY column_a, column_b, a) - 1) / 2 AS rank_a,
           rank() OVER (PARTITION BY column_a, column_b ORDER BY b)
               + (count(*) OVER (PARTITION BY column_a, column_b, b) - 1) / 2 AS rank_b
    FROM paired
    WHERE a IS NOT NULL AND b IS NOT NULL
), correlated AS (
    SELECT column_a, column_b, count(a) AS n,
           if(n > 2 AND min(a) < max(a) AND min(b) < max(b), corr(rank_a, rank_b), NULL) AS rho,
           if(min(a) < max(a), regr_slope(b, a), NULL) AS slope,
           if(min(a) < max(a), regr_intercept(b, a), NULL) AS intercept
    FROM (SELECT DISTINCT column_a, column_b FROM paired)
        LEFT JOIN ranked USING (column_a, column_b)
    GROUP BY column_a, column_b
), tested AS (
    SELECT *, ${p_value} AS p_value
    FROM (
        SELECT *, if(n > 2, n - 2, NULL) AS df, rho * sqrt(df / greatest(1 - rho ^ 2, 1e-99)) AS t
        FROM correlated
    )
)
SELECT column_a, column_b, n, rho, p_value, p_value <= 0.05 AS reject, slope, intercept FROM tested
