WITH numbers AS (
    SELECT column_name, CAST(value AS DOUBLE) AS value
    FROM mall_customers UNPIVOT (value FOR column_name IN (age, annual_income, spending_score))
), ranges AS (
    SELECT column_name,
           if(min(value) < max(value), 0, 0.001 * coalesce(nullif(abs(min(value)), 0), 1))
               AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM numbers GROUP BY column_name
), bins AS (
    SELECT column_name, bin, low + (bin - 1) * ((high - low) / 10) AS lower_edge,
           if(bin = 10, high, low + bin * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM ranges)
)
SELECT column_name, CAST(bin AS VARCHAR) AS bucket, lower_edge, upper_edge,
       count(*) FILTER ((value > lower_edge OR bin = 1) AND value <= upper_edge) AS n
FROM bins JOIN numbers USING (column_name)
GROUP BY column_name, bin, lower_edge, upper_edge
UNION ALL
SELECT 'gender', gender, NULL, NULL, count(*)
FROM mall_customers WHERE gender IS NOT NULL GROUP BY gender
