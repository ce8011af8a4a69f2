-- Descriptive statistics of "value". Measuring from the minimum keeps the deviation's digits.
avg(value) AS mean,
list_stddev_samp(list_transform(list(value), lambda one: one - min(value))) AS std,
min(value) AS min_value,
quantile_cont(value, 0.25) AS p25,
quantile_cont(value, 0.5) AS p50,
quantile_cont(value, 0.75) AS p75,
max(value) AS max_value
