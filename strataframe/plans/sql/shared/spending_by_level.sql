SELECT family, level, CAST(spending_score AS DOUBLE) AS value
FROM (SELECT * REPLACE (CAST(male AS VARCHAR) AS male) FROM (${banded_customers}))
UNPIVOT (level FOR family IN (male, age_binned, income_binned))
