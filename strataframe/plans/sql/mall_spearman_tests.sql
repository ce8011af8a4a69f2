WITH subject AS (SELECT age, annual_income, spending_score FROM mall_customers),
paired AS (${cell_pairs})
SELECT *, printf('f(x)=%.5fx+%.0f', round_even(slope, 5) + 0.0, round_even(intercept, 0) + 0.0)
           AS equation
FROM (${rank_tests})
