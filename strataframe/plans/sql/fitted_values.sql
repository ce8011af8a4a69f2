SELECT customer_id, spending_score,
       nullif(regr_slope(spending_score, age) OVER (), 'NaN') * age
           + regr_intercept(spending_score, age) OVER () AS fitted_by_age,
       nullif(regr_slope(spending_score, annual_income) OVER (), 'NaN') * annual_income
           + regr_intercept(spending_score, annual_income) OVER () AS fitted_by_income
FROM mall_customers
