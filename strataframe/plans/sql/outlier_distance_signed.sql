WITH scored AS (
    SELECT customer_id, column_name, ${fences}
    FROM mall_customers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (age, annual_income, spending_score))
    WINDOW peers AS (PARTITION BY column_name)
)
SELECT mall_customers.*,
       max(excess) FILTER (column_name = 'age') AS age_outlier,
       max(excess) FILTER (column_name = 'annual_income') AS annual_income_outlier,
       max(excess) FILTER (column_name = 'spending_score') AS spending_score_outlier
FROM mall_customers JOIN scored USING (customer_id)
GROUP BY ALL
