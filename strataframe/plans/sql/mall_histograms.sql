WITH numbers AS (
    SELECT column_name, CAST(value AS DOUBLE) AS value, 10 AS bins
    FROM mall_customers UNPIVOT (value FOR column_name IN (age, annual_income, spending_score))
)
${histogram_bins}
