SELECT male, age_binned, income_binned, count(*) AS n, min(spending_score) AS min_score,
       max(spending_score) AS max_score, max_score - min_score AS score_range
FROM (${banded_customers})
WHERE age_binned IS NOT NULL AND income_binned IS NOT NULL
GROUP BY male, age_binned, income_binned
