SELECT feature, count(value) AS n,
       if(min(value) < max(value), regr_slope(logerror, value), NULL) AS slope,
       if(min(value) < max(value), regr_intercept(logerror, value), NULL) AS intercept
FROM (${filled_pairs}) UNPIVOT INCLUDE NULLS (value FOR feature IN (${continuous_measures}))
WHERE logerror IS NOT NULL
GROUP BY feature
