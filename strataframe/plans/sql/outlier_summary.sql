WITH scored AS (
    SELECT *, ${fences} FROM (${size_and_tax_values}) WINDOW peers AS (PARTITION BY column_name)
)
SELECT name AS column_name, count(value) AS n, ${statistics}
FROM (SELECT column_name || '_outlier' AS name, nullif(abs(excess), 0) AS value FROM scored)
GROUP BY name
