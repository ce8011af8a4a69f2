SELECT *,
       CAST(gender IS NOT DISTINCT FROM 'Male' AS INTEGER) AS male,
       CASE WHEN age BETWEEN 1 AND 33 THEN '<33'
            WHEN age BETWEEN 34 AND 40 THEN '33-40'
            WHEN age BETWEEN 41 AND 80 THEN '>40' END AS age_binned,
       CASE WHEN annual_income BETWEEN 1 AND 40 THEN '<40'
            WHEN annual_income BETWEEN 41 AND 66 THEN '40-66'
            WHEN annual_income BETWEEN 67 AND 140 THEN '>66' END AS income_binned
FROM mall_customers
WHERE spending_score IS NOT NULL
