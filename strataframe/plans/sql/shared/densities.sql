-- The density curve of each family and level in "observations", from every value at every point.
WITH curves AS (
    SELECT family, level, count(*) AS n, avg(value) AS mean,
           stddev_samp(value) * count(*) ^ -0.2 AS bandwidth, min(value) AS low, max(value) AS high
    FROM observations
    GROUP BY family, level
    HAVING low < high
), points AS (
    SELECT *, low - 3 * bandwidth + point * (high - low + 6 * bandwidth) / 199 AS x
    FROM (SELECT *, CAST(unnest(range(200)) AS INTEGER) AS point FROM curves)
), heights AS (
    SELECT family, level, point, n, mean, bandwidth, x,
           avg(exp(-0.5 * ((x - value) / bandwidth) ^ 2)) / bandwidth / sqrt(2 * pi()) AS density
    FROM points JOIN observations USING (family, level)
    GROUP BY family, level, point, n, mean, bandwidth, x
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM heights
