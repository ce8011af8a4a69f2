-- The fences of each column in "numbers" (column_name, value), and the counts beyond them.
SELECT column_name, count(value) AS n, q1, q3, q3 - q1 AS iqr, lower_fence, upper_fence,
       count(*) FILTER (excess < 0) AS n_below, count(*) FILTER (excess > 0) AS n_above
FROM (SELECT *, ${fences} FROM numbers WINDOW peers AS (PARTITION BY column_name))
GROUP BY column_name, q1, q3, lower_fence, upper_fence
